import random

from logweave.llm.near_duplicates import keep_one_of_each, near_duplicates


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """Smallest linked id for every row by comparing all pairs."""
    sets, root = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[find(i)] = min(doc_id, lowest.get(find(i), doc_id))
    return {(doc_id, len(sets[i]), lowest[find(i)]) for i, (doc_id, _) in enumerate(rows)}


def test_groups_match_comparison_of_all_pairs(spark):
    rng, rows = random.Random(5), []
    for group in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 8, 40, 150]))]
        for _ in range(rng.choice([1, 1, 3, 6])):
            rows.append((rng.randrange(10 ** 9), " ".join(words)))
            words = words[:]
            for _ in range(rng.choice([0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == _components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_chain_of_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[3 * i:3 * i + 100])) for i in range(60)]
    assert {r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_large_group_of_copies_near_the_threshold(spark):
    """400 copies of one text, each with a few words replaced, so that most pairs lie between 65% and 85%."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for doc_id in range(400):
        copy = words[:]
        for at in rng.sample(range(200), rng.choice([2, 3, 3, 4, 4])):
            copy[at] = f"x{rng.randrange(10 ** 6)}"
        rows.append((doc_id, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == _components(rows)


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {(r.doc_id, r.component_id) for r in found} == {
        (1, 1), (None, 1), (None, None), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7), (8, 8)}
    kept = keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7, 8]
    assert near_duplicates(no_docs).count() == keep_one_of_each(no_docs).count() == 0
