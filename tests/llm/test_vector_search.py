import math

import numpy as np
import pytest

from logweave.llm.vector_search import add_bitmaps, best_rows, integer_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def _plain(rows, k):
    whole = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, []).append([math.floor(256 * float(np.float32(x))) for x in v])
    out = set()
    for q, vectors in whole.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[0], v)), i) for i, vs in whole.items() if i != q for v in vs)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_same_as_plain_scores_with_ties_and_broken_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in np.round(rng.normal(size=6), 1)], "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], "x") for i in range(40)]
    rows += [(1001, None, "x"), (1005, [1.0, None], "x"), (1010, [float("nan")] * 6, "x"), (1015, [float("inf")] * 6, "x"), (None, [1.0] * 6, "x")]
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), "embedding")
    found = top_k(vectors, vectors.where("vec_id % 5 = 0"), 4).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == _plain(rows, 4)


def test_few_rows_and_empty_tables(spark):
    rows = integer_vectors(spark.createDataFrame([(0, [1.0], "x"), (1, [2.0], "x"), (2, [-1.0], "x")], SCHEMA), "embedding")
    found = top_k(rows, rows.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 256 * 512), (2, -256 * 256)]
    assert top_k(rows.limit(0), rows.limit(0), 5).count() == 0
    assert top_k(rows.where("vec_id = 0"), rows.where("vec_id = 0"), 5).count() == 0


def test_large_components_are_exact(spark):
    """Components far above the usual ones, up to scores that just fit in 64 bits, and one that does not."""
    values = [[70_000.5, -1.25], [-3e6, 2e6], [5e6, 5e6], [1e7, -7.0], [0.5, 0.25], [-70_000.5, 66_000.0]]
    schema = "vec_id long, embedding array<double>"
    vectors = integer_vectors(spark.createDataFrame(list(enumerate(values)), schema), "embedding")
    whole = [[math.floor(256 * x) for x in v] for v in values]
    found = {(r.query_id, r.vec_id): r.score for r in top_k(vectors, vectors, 5).collect()}
    assert found == {(i, j): sum(a * b for a, b in zip(whole[i], whole[j])) for i in range(6) for j in range(6) if i != j}
    huge = integer_vectors(spark.createDataFrame([(0, [1e9]), (1, [1e9])], schema), "embedding")
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        top_k(huge, huge, 1).collect()


def test_bitmap_sums_and_choice():
    values = np.random.default_rng(2).integers(0, 2, (9, 64), np.uint8)
    planes = add_bitmaps({0: np.packbits(values, axis=1).view(np.uint64)})
    total = sum(np.unpackbits(p.view(np.uint8)).astype(int) << w for w, p in enumerate(planes) if p is not None)
    assert (total == values.sum(0)).all()
    full = np.full(1, ~np.uint64(0))
    assert sorted(best_rows(planes, full, 7)) == sorted(np.lexsort((np.arange(64), -total))[:7])
