import hashlib
from collections import defaultdict

from logweave.llm.exact_duplicates import equal_texts, keep_one_text


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    last = {t: max(ids, key=lambda i: (i is not None, i)) for t, ids in groups.items()}
    return sorted((doc_id or 0, last[t or ""] or 0, len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for doc_id, t in rows)


def test_frequent_and_rare_texts_match_grouping(spark):
    """One text holds a third of the rows, others a few, and 20,000 are alone, more than the summary of frequent ones can hold."""
    rows = [(i, "frequent" if i % 3 == 0 else f"pair {i // 8}" if i % 3 == 1 and i % 5 == 0 else f"text {i}") for i in range(40000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = equal_texts(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == _expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert {r.doc_id for r in keep_one_text(docs).collect()} == {r.keep_id for r in found}


def test_texts_that_look_alike_are_told_apart(spark):
    rows = list(enumerate(["a", "A", "a ", " a", "a\n", "é", "é", "", " "]))
    assert {r.group_size for r in equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {1}


def test_odd_rows(odd_docs, no_docs):
    found = equal_texts(odd_docs).collect()
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.text_sha256) for r in found) == _expected(rows)
    assert sum(r.kept for r in found) == len({t or "" for _, t in rows})
    kept = keep_one_text(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 3, 4, 5, 6, 7, 8]
    assert equal_texts(no_docs).count() == keep_one_text(no_docs).count() == 0
