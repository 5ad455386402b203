"""Running streams to completion and writing micro-batches idempotently.

A micro-batch may run more than once (a task or the driver fails after the
write but before the checkpoint commit). Every batch writer here therefore
writes into its own ``batch=<run>-<id>`` partition with dynamic partition
overwrite, so a repeated batch replaces exactly what its earlier attempt
wrote and never adds a second copy. ``<run>`` names the stream by its
checkpoint, so a second stream writing to the same table (a redelivery)
never reuses another stream's partitions. Progress is committed by
Structured Streaming only after ``foreachBatch`` returns, that is, after
the write.
"""

from __future__ import annotations

import contextlib
import hashlib
import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweave import paths

BATCH_COL = "batch"


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source limits allow."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if finished is False:
        q.stop()
        raise TimeoutError("stream did not finish in time")
    if q.exception() is not None:
        raise q.exception()
    return q


@contextlib.contextmanager
def quick_progress(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Settings with which a stream of thousands of small micro-batches records its progress quickly.

    By default every micro-batch lists the log files of the last ten minutes, so it takes longer the more there
    have been; and on a mounted disk each log entry starts several processes. What the session sets itself is kept.
    """
    wanted = {"spark.sql.streaming.fileSource.log.cleanupDelay": "10s", "spark.sql.streaming.fileSink.log.cleanupDelay": "10s"}
    if paths.is_local(spark, checkpoint):
        wanted["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    added = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def run_tag(checkpoint: str) -> str:
    """A short stable name for the stream that owns ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def batch_name(run: str, batch_id: int) -> str:
    return f"{run}-{int(batch_id):012d}"


def write_batch(df: DataFrame, path: str, batch: str | int, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch under ``path/batch=<batch>``, replacing any earlier attempt of it."""
    name = batch if isinstance(batch, str) else batch_name("run", batch)
    (df.withColumn(BATCH_COL, F.lit(name))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
     .partitionBy(BATCH_COL, *partition_by).save(path))


def committed_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches stored under ``path``, from its folders; no data file is listed."""
    start = f"{BATCH_COL}="
    return [name[len(start):] for name in paths.list_names(spark, path) if name.startswith(start)]


def earlier_output(spark: SparkSession, path: str, batch: str, schema=None) -> DataFrame | None:
    """Rows written by every other batch (None when there are none).

    Excluding the current batch keeps a repeated batch from treating its
    own earlier attempt as already-seen data.
    """
    if not any(b != batch for b in committed_batches(spark, path)):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).where(F.col(BATCH_COL) != batch)


def read_output(spark: SparkSession, path: str, columns: Sequence[str] | str | None = None) -> DataFrame:
    """The rows that a stream has written. With ``columns`` as "name type, ..." a stream without rows gives an empty table."""
    if isinstance(columns, str):
        empty = spark.createDataFrame([], columns)
        if not paths.exists(spark, path):
            return empty
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df.drop(BATCH_COL)


class NumberedState:
    """What a ``foreachBatch`` writer carries from one micro-batch to the next: rows and a few facts, stored under the batch's number.

    A batch that is repeated starts from the state before it and replaces what it saved.
    """

    def __init__(self, spark: SparkSession, root: str, columns: str):
        self.spark, self.root, self.columns = spark, root, columns

    def facts(self, batch_id: int | None = None) -> dict:
        """Facts saved by a batch, or by the last one."""
        name = "last" if batch_id is None else batch_id
        return json.loads(paths.read_text(self.spark, f"{self.root}/facts/{name}") or "{}")

    def rows(self, batch_id: int | None = None) -> DataFrame:
        """Rows saved by a batch, or by the last one."""
        return read_output(self.spark, f"{self.root}/rows/{self.facts().get('batch') if batch_id is None else batch_id}", self.columns)

    def save(self, batch_id: int, rows: DataFrame, **facts) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/rows/{batch_id}")
        for name in (batch_id, "last"):
            paths.write_text(self.spark, f"{self.root}/facts/{name}", json.dumps({**facts, "batch": batch_id}))


class FirstPerKey:
    """``foreachBatch`` writer that appends only keys not written before ("insert if absent").

    ``prepare`` turns a micro-batch into at most one row per key (for example
    the earliest copy); rows whose key was written by an earlier batch are
    dropped; the rest are written as this batch's partition. The written
    table is the set of seen keys, so replays and redeliveries change nothing.

    With ``order``, a row that comes before the stored ones of its key is written
    too, so the first stored row by ``order``, which readers take, does not depend on
    where batches begin.
    """

    def __init__(self, path: str, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame],
                 run: str = "run", order: Sequence[str] = ()):
        self.path = path
        self.order = list(order)
        self.keys = list(keys)
        self.prepare = prepare
        self.run = run

    def __call__(self, batch: DataFrame, batch_id: int) -> str:
        spark = batch.sparkSession
        name = batch_name(self.run, batch_id)
        rows = self.prepare(batch)
        seen = earlier_output(spark, self.path, name)
        if seen is not None and self.order:
            first = seen.groupBy(*self.keys).agg(F.min(F.struct(*self.order)).alias("_first"))
            earlier = F.col("_first").isNull() | (F.struct(*self.order) < F.col("_first"))
            rows = rows.join(first, self.keys, "left").where(earlier).drop("_first")
        elif seen is not None:
            rows = rows.join(seen.select(*self.keys).distinct(), self.keys, "left_anti")
        write_batch(rows, self.path, name)
        return name
