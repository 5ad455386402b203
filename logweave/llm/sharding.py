"""Sharding by weighted rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the highest score wins. A shard's share follows its weight, and
when a shard is added the only records that move are those it wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.windows import ranged_running
from logweave.sources.tables import load

SHARDS = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins ``key``. Null is a key like any other."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        draws.append(F.struct((-F.log((bits + 0.5) / float(1 << 53)) / F.lit(float(weight))).alias("draw"),
                              F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_shard(records: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Add the column ``shard``; no row is moved between tasks. A column of that name is replaced."""
    return records.withColumn("shard", rendezvous_shard(F.col(key), weights))


def shard_layout(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, new_weight: float = 1.0) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, size (UTF-8 bytes of the text plus 1, null counts as empty),
    text_crc32, law (``key``: the doc_id and the shards decide), shard, slot (from 0
    without gaps in each shard, in an order shuffled by hash) and grown_shard, the
    shard after one of ``new_weight`` is added. Rows with equal doc_id, null
    included, share a shard and take slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"),
        F.xxhash64(F.lit("slot"), "doc_id").alias("_mixed"))
    numbered = ranged_running(placed, ["shard"], ["_mixed", "doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table over 16 equal shards."""
    return shard_layout(load(spark, data_dir, "documents", ["doc_id", "text"]))
