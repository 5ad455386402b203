from logweave.llm.mixing import mix_sources, repeat_by_mix


def _targets(sizes):
    """Water filling, source by source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), set()
    while True:
        level = left / max(1e-12, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and weight[s] * level > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over
        left -= sum(2 * sizes[s] for s in over)


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i * 7919 % 60), ("a", "b", "c", None, "d")[i * i % 5], "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    sizes, taken = {}, {}
    source = {i: s for i, _, s, _ in rows}
    found = mix_sources(docs).collect()
    for r in found:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    for name, target in _targets(sizes).items():
        assert abs(taken[name] - target) <= 60
        assert all(abs(r.target - target) < 1e-3 for r in found if source[r.doc_id] == name)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)


def test_odd_rows(odd_docs, no_docs):
    found = mix_sources(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.taken <= 2 * r.size for r in found)
    mixed = repeat_by_mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mix_sources(no_docs).count() == repeat_by_mix(no_docs).count() == 0
