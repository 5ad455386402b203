"""From raw documents to sharded training data, in five stages.

Every stage takes (spark, docs, data_dir), with ``docs`` as the stage before it left
them, and returns the documents to go on with. :func:`run` writes each result to the
cluster's shared storage and reads it back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.decontamination import drop_contaminated
from logweave.llm.mixing import repeat_by_mix
from logweave.llm.near_duplicates import keep_one_of_each
from logweave.llm.quality import keep_good
from logweave.llm.sharding import with_shard
from logweave.sources.tables import load
from logweave.staging import staged


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, load(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, load(spark, data_dir, "benchmark", ["item_id", "text"]))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share."""
    return repeat_by_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard each document is stored in."""
    return with_shard(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
