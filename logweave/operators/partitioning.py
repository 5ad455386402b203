"""Partitioning, caching and checkpointing: operators that change layout, not rows.

Tests of these check the layout (partition counts, plan shape) as well as
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from logweave.session import checkpoint_root


def repartition(df: DataFrame, n: int) -> DataFrame:
    """Shuffle into ``n`` partitions of about equal size (round robin)."""
    return df.repartition(n)


def coalesce(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """Merge partitions down to ``n`` without a shuffle, or with one when ``shuffle`` is set.

    Without a shuffle the count can only go down; a drastic reduction should
    shuffle so the upstream work keeps its parallelism.
    """
    return df.repartition(n) if shuffle else df.coalesce(n)


def distribute_by(df: DataFrame, keys: Sequence[str], n: int | None = None) -> DataFrame:
    """Hash-partition so equal keys land in the same partition."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def range_partition(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Partition by sampled key ranges; ranges of different partitions do not overlap."""
    return df.repartitionByRange(n, *keys)


def custom_partition(df: DataFrame, id_expr: Column, n: int) -> DataFrame:
    """Place each row in the partition ``id_expr`` names (taken modulo ``n``)."""
    return df.repartitionById(n, id_expr.cast("int"))


def partition_by(df: DataFrame, path: str, cols: Sequence[str], mode: str = "errorifexists") -> None:
    """Write a table with one folder per value of ``cols`` (read back with partition pruning).

    Rows of a folder are brought together first, so it gets files of a good size whatever the number of tasks;
    a very large folder is split over several.
    """
    df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path)


def persist(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a result for reuse (lazy: filled by the next action); spills to disk by default."""
    return df.persist(level)


def cache(df: DataFrame) -> DataFrame:
    return df.cache()


def unpersist(df: DataFrame) -> DataFrame:
    """Release a kept result right away."""
    return df.unpersist(blocking=True)


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save a result to the shared checkpoint folder and cut its lineage.

    The folder is the session's ``spark.checkpoint.dir``; the saved copy
    survives the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
