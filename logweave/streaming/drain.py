"""Draining the backlog of a topic table under a cap on the records that one micro-batch takes.

The backlogs of all partitions are laid end to end and cut into pieces of at most ``cap`` offsets; a piece is a few
offset ranges. One small file per piece goes to a queue folder, and a stream over that folder takes one file at a
time, so Structured Streaming keeps the progress and resumes after a stop.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.streaming.runner import batch_name, read_output, run_available, run_tag, write_batch

_PLAN = "first long, cap long, topic string, partition int, start long, until long"
Ranges = list[tuple[str, int, int, int]]


def cut_backlog(backlogs: Ranges, piece: int, cap: int) -> Ranges:
    """The (topic, partition, start, until) of one piece, from the same of all backlogs laid end to end."""
    low, high, at, out = piece * cap, (piece + 1) * cap, 0, []
    for topic, partition, start, until in backlogs:
        a, b = max(low, at), min(high, at + until - start)
        if a < b:
            out.append((topic, partition, start + a - at, start + b - at))
        at += until - start
    return out


def _pieces(backlogs: Ranges, cap: int) -> int:
    return -(-sum(until - start for *_, start, until in backlogs) // cap)


def _in_ranges(ranges: Ranges) -> Column:
    """A filter that reaches the scan, so that only files and row groups with these offsets are read."""
    return functools.reduce(lambda a, b: a | b, [
        (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= start) & (F.col("offset") < until)
        for topic, partition, start, until in ranges])


class CappedDrain:
    """Copies the records of a topic table to a store under ``base``, at most ``cap`` offsets per micro-batch.

    Run again, it finishes what a stop has left and takes what the topics have gained since. The driver holds one
    row per topic partition and run.
    """

    def __init__(self, records: DataFrame, base: str, cap: int):
        if cap < 1:
            raise ValueError("the cap must be at least 1")
        self.records, self.base, self.cap, self.spark = records, base, cap, records.sparkSession

    def _plans(self) -> dict[int, tuple[int, Ranges]]:
        """For the first piece of every run: its cap and backlogs."""
        plans: dict[int, tuple[int, Ranges]] = {}
        for r in sorted(read_output(self.spark, f"{self.base}/plans", _PLAN).collect()):
            plans.setdefault(r.first, (r.cap, []))[1].append((r.topic, r.partition, r.start, r.until))
        return plans

    def _queue(self) -> None:
        """Plan what is not planned yet, then add the files that are missing for planned pieces."""
        planned = read_output(self.spark, f"{self.base}/plans", _PLAN).groupBy("topic", "partition").agg(F.max("until").alias("start"))
        ends = self.records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until"))
        left = ends.join(planned, ["topic", "partition"], "left").withColumn("start", F.coalesce("start", F.lit(0))).where("start < until")
        plans = self._plans()
        first = max((n + _pieces(ranges, cap) for n, (cap, ranges) in plans.items()), default=0)
        (left.select(F.lit(first).cast("long").alias("first"), F.lit(self.cap).cast("long").alias("cap"), "topic", "partition", "start", "until")
         .write.mode("append").parquet(f"{self.base}/plans"))
        total = max((n + _pieces(ranges, cap) for n, (cap, ranges) in self._plans().items()), default=0)
        queued = read_output(self.spark, f"{self.base}/queue", "id long").count()
        if queued < total:
            self.spark.range(queued, total, 1, total - queued).write.mode("append").parquet(f"{self.base}/queue")

    def run(self) -> None:
        self._queue()
        plans = self._plans()

        def deliver(_: DataFrame, batch_id: int) -> None:
            # Files of the queue may come in any order; the n-th micro-batch always takes the n-th piece, so offsets only rise.
            first = max(n for n in plans if n <= batch_id)
            cap, backlogs = plans[first]
            piece = self.records.where(_in_ranges(cut_backlog(backlogs, batch_id - first, cap)))
            write_batch(piece, f"{self.base}/records", batch_name(run_tag(self.base), batch_id))

        if plans:
            stream = self.spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{self.base}/queue")
            run_available(stream.writeStream.foreachBatch(deliver), f"{self.base}/checkpoint")

    def stored(self) -> DataFrame:
        """All records copied so far, with the number of the ``batch`` that stored each."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.records.schema)
        return read_output(self.spark, f"{self.base}/records", f"{columns}, batch string").withColumn(
            "batch", F.substring_index("batch", "-", -1).cast("long"))
