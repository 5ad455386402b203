import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm.manifest import FIELDS, proof_digest, proofs


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS])


def _tree(nodes):
    """The root over a list of digests, and what stands beside the way of each one."""
    beside, ways = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k, members in enumerate(ways):
            for i in members:
                if k ^ 1 < len(nodes):
                    beside[i].append(nodes[k ^ 1])
        ways = [sum(ways[k:k + 2], []) for k in range(0, len(ways), 2)]
        nodes = [_h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], beside


def _expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row["lang"]].append(((row["doc_id"] is not None, row["doc_id"] or 0), _leaf(row), row["doc_id"]))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    subtrees = {n: _tree([leaf for _, leaf, _ in sorted(trees[n])]) for n in names}
    root, above = _tree([subtrees[n][0] for n in names])
    return [(doc_id, leaf, subtrees[n][0], root, _h(*beside, *above[k])) for k, n in enumerate(names)
            for (_, leaf, doc_id), beside in zip(sorted(trees[n]), subtrees[n][1])]


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("sizes", [[1], [2, 1], [600, 257, 256, 1, 3], [70000]])
def test_proofs_match_tree_built_in_one_piece(spark, sizes):
    rows = [{"doc_id": 7 * i, "source": "web", "lang": None if k == 1 else f"é{k}", "n_chars": None if i % 5 == 0 else i, "text": f"text ü {i}"}
            for k, size in enumerate(sizes) for i in range(k, k + size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = proofs(docs)
    assert found.where("not verified or folded_root <> root").isEmpty()
    assert _sorted(found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path"))).collect()) == _sorted(_expected(rows))


def test_changed_rows_do_not_verify(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "'web' as source", "if(id % 3 = 0, 'en', 'de') as lang", "id as n_chars", "concat('t', id) as text")
    copy = F.struct("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") % 10 == 0, F.lit("other")).otherwise(F.col("text")).alias("text"))
    assert all(r.verified == (r.doc_id % 10 != 0) for r in proofs(docs.withColumn("received", copy), "received").collect())


def test_odd_rows(odd_docs, no_docs):
    with_size = odd_docs.withColumn("n_chars", F.length("text"))
    found = proofs(with_size)
    expected = _expected([r.asDict() for r in with_size.collect()])
    assert _sorted(found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path"))).collect()) == _sorted(expected)
    assert proofs(no_docs.withColumn("n_chars", F.lit(1))).count() == 0
