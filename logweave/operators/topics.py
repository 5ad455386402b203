"""Topic tables: append-only partitioned logs with dense offsets, and consumer groups.

A topic table holds ``topic, partition, offset, key, value, timestamp`` and is
stored partitioned by topic and partition and sorted by offset inside each
partition, so reading one partition, or an offset range of it, touches only
that partition's files and the row groups whose statistics overlap the range.
Consumer positions come from a commits table; nothing imitates a broker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import json_string_field
from logweave.operators.joins import broadcast_join
from logweave.operators.windows import ranged_running

PARTITION_KEYS = ["topic", "partition"]


def message_id(value: Column | str) -> Column:
    """The string ``msg_id`` of a JSON object value; null for invalid JSON or no such string."""
    return json_string_field(value, "msg_id")


def partition_for(key: Column, partitions: int) -> Column:
    """Partition of a record: non-negative remainder of its numeric key; null keys go to 0."""
    return F.coalesce(F.pmod(key, F.lit(partitions)), F.lit(0)).cast("int")


def end_offsets(records: DataFrame) -> DataFrame:
    """Next offset to be written per (topic, partition): greatest stored offset plus one."""
    return records.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("end_offset"))


def assign_offsets(df: DataFrame, topic: str, partitions: int, key: Column, order: Sequence[str],
                   base: DataFrame | None = None) -> DataFrame:
    """Give each record a partition and a dense offset in ``order`` within its partition.

    Offsets continue from ``base`` (``topic, partition, end_offset``) when given, else start at 0. They are
    counted in ranges cut from the data, so one partition is never a single task.
    """
    rows = df.withColumn("topic", F.lit(topic)).withColumn("partition", partition_for(key, partitions))
    numbered = ranged_running(rows, PARTITION_KEYS, order, "_pos")
    start = F.lit(0)
    if base is not None:
        # One row per topic partition: bounded by the topic's partition count.
        numbered = numbered.join(F.broadcast(base.select(*PARTITION_KEYS, "end_offset")), PARTITION_KEYS, "left")
        start = F.coalesce(F.col("end_offset"), F.lit(0))
    return numbered.withColumn("offset", start + F.col("_pos") - 1).drop("_pos", "end_offset")


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records partitioned by topic and partition, sorted by offset in each file.

    Records are range-partitioned on (topic, partition, offset), so a busy
    topic partition is written by many tasks, each holding one contiguous
    offset range: no task writes a whole partition, and a seek touches only
    the files whose offset range overlaps it. One Spark job writes the whole
    append and commits it at the end, so a failed append adds no files.
    """
    (records.repartitionByRange(*PARTITION_KEYS, "offset").sortWithinPartitions(*PARTITION_KEYS, "offset")
     .write.mode(mode).partitionBy(*PARTITION_KEYS).parquet(path))


def seek(topic_table: DataFrame, topic: str, partition: int, start: int, end: int) -> DataFrame:
    """Records of one partition with ``start <= offset <= end`` (pruned to that partition)."""
    return topic_table.where((F.col("topic") == topic) & (F.col("partition") == partition)
                             & F.col("offset").between(start, end))


def current_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Committed position of every subscribed group on every partition holding records.

    A group subscribes to each topic it ever committed on. Its position on a
    partition is the ``next_offset`` of its latest commit there (greatest
    ``committed_at``, then greatest ``next_offset``), or 0 where it never
    committed. Also carries the partition's ``end_offset``.
    """
    latest = commits.groupBy("group_id", *PARTITION_KEYS).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("_c")
    ).select("group_id", *PARTITION_KEYS, F.col("_c.next_offset").alias("committed"))
    subs = commits.select("group_id", "topic").distinct()
    parts = end_offsets(records)
    grid = subs.join(parts, "topic")
    return (grid.join(latest, ["group_id", *PARTITION_KEYS], "left")
            .withColumn("committed", F.coalesce("committed", F.lit(0)).cast("long")))


def consume(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Every record at or after each subscribed group's position, once per group."""
    pos = positions.select("group_id", *PARTITION_KEYS, "committed")
    joined = broadcast_join(records, pos, PARTITION_KEYS)
    return joined.where(F.col("offset") >= F.col("committed")).drop("committed")


def consumer_lag(positions: DataFrame) -> DataFrame:
    """Committed position, end offset and lag per group and partition."""
    return positions.select("group_id", *PARTITION_KEYS, "committed", "end_offset",
                            (F.col("end_offset") - F.col("committed")).alias("lag"))


def audit_delivery(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Send log against stored records: each message ok, lost, duplicated or unexpected.

    ``received`` holds ``msg_id, topic`` per stored record (null ids ignored).
    Both sides are reduced to one row per id before the full join.
    """
    s = sent.groupBy("msg_id").agg(F.count(F.lit(1)).alias("attempts"), F.min("topic").alias("_st"))
    r = (received.where(F.col("msg_id").isNotNull()).groupBy("msg_id")
         .agg(F.count(F.lit(1)).alias("stored"), F.min("topic").alias("_rt")))
    j = s.join(r, "msg_id", "full")
    attempts = F.coalesce("attempts", F.lit(0)).cast("long")
    stored = F.coalesce("stored", F.lit(0)).cast("long")
    status = (F.when((attempts > 0) & (stored == 0), "lost").when(attempts == 0, "unexpected")
              .when(stored > 1, "duplicated").otherwise("ok"))
    return j.select("msg_id", F.coalesce("_st", "_rt").alias("topic"), attempts.alias("attempts"),
                    stored.alias("stored"), status.alias("status"))


def first_copies(records: DataFrame, id_col: str, order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per non-null id the copy first in ``order``; rows with a null id are all kept."""
    fields = [*order, *[c for c in carry if c not in order]]
    with_id = records.where(F.col(id_col).isNotNull())
    firsts = with_id.groupBy(id_col).agg(F.min(F.struct(*fields)).alias("_f")).select(
        id_col, *[F.col(f"_f.{c}").alias(c) for c in fields])
    no_id = records.where(F.col(id_col).isNull()).select(id_col, *fields)
    return firsts.unionByName(no_id)


def retain(records: DataFrame, positions: DataFrame, cutoff: Column) -> DataFrame:
    """Records kept by retention: newer than ``cutoff`` or not yet consumed by every group.

    Records of topics nobody subscribes to are kept only when not older than the cutoff.
    """
    floor = positions.groupBy(*PARTITION_KEYS).agg(F.min("committed").alias("_floor"))
    j = broadcast_join(records, floor, PARTITION_KEYS, "left")
    old = F.col("timestamp") < cutoff
    consumed = F.col("_floor").isNull() | (F.col("offset") < F.col("_floor"))
    return j.where(~(old & consumed)).drop("_floor")
