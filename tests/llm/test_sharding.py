import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm.sharding import rendezvous_shard, shard_layout, with_shard


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark):
    docs = spark.range(20000).selectExpr("id as doc_id", "concat('é', id) as text", "'x' as slot")
    slots = defaultdict(list)
    for r in shard_layout(docs).collect():
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
        assert r.size == len(f"é{r.doc_id}".encode()) + 1 and r.text_crc32 == zlib.crc32(f"é{r.doc_id}".encode())
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.2 * 20000 / 16


def test_shares_follow_weights(spark):
    counts = Counter(r[0] for r in spark.range(30000).select(rendezvous_shard(F.col("id"), [1.0, 2.0, 3.0])).collect())
    assert all(abs(counts[s] / 30000 - (s + 1) / 6) < 0.02 for s in range(3))
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [1.0, 0.0])


def test_odd_rows(odd_docs, no_docs):
    placed = shard_layout(odd_docs).collect()
    assert len(placed) == odd_docs.count()
    assert len({r.shard for r in placed if r.doc_id == 1}) == len({r.shard for r in placed if r.doc_id is None}) == 1
    assert with_shard(odd_docs).columns == odd_docs.columns
    assert shard_layout(no_docs).count() == 0
