"""Counts per time window from a stream, where each window is written once, when it can no longer change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.streaming.runner import NumberedState, batch_name, read_output, run_available, run_tag, write_batch

COUNTS = "window_start timestamp, window_end timestamp, host string, requests long, errors long"
_OPEN = "window_start timestamp, host string, req_id long, error boolean"


class WindowCounts:
    """Distinct requests and server errors per host and window of ``minutes``, kept under ``base``.

    A row that landed more than ``allowed`` seconds after its event time is too late and only counted. As rows arrive in
    landing order, a window is complete once a row has landed that long after its end. Its counts are written then, and
    its requests leave the state, which holds the open windows alone.
    """

    def __init__(self, spark: SparkSession, base: str, minutes: int = 10, allowed: int = 3600):
        self.spark, self.base, self.minutes, self.allowed = spark, base, minutes, allowed
        self.state = NumberedState(spark, f"{base}/state", _OPEN)

    def _counted(self, requests: DataFrame) -> DataFrame:
        end = F.timestamp_seconds(F.unix_seconds("window_start") + self.minutes * 60)
        return requests.groupBy("window_start", end.alias("window_end"), "host").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if("error").alias("errors"))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        before, step = self.state.facts(batch_id - 1), self.minutes * 60
        late = F.unix_micros("landed_at") - F.unix_micros("ts") > self.allowed * 1_000_000
        landed, dropped = batch.agg(F.unix_micros(F.max("landed_at")), F.count_if(late)).first()
        closed_before = before.get("landed", 0)
        landed = max(closed_before, landed or 0)
        start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / step) * step)
        rows = batch.where(~late).select(start.alias("window_start"), "host", "req_id", F.coalesce(F.col("status") >= 500, F.lit(False)).alias("error"))

        def complete(at: int) -> Column:
            return F.unix_micros("window_start") + (step + self.allowed) * 1_000_000 <= at

        # A copy of a request may come after its window was written.
        known = self.state.rows(batch_id - 1).unionByName(rows.where(~complete(closed_before))).dropDuplicates(["req_id"]).persist()
        try:
            write_batch(self._counted(known.where(complete(landed))), f"{self.base}/counts", batch_name(run_tag(self.base), batch_id))
            self.state.save(batch_id, known.where(~complete(landed)), landed=landed, late=before.get("late", 0) + dropped)
        finally:
            known.unpersist()

    def run(self, access: DataFrame) -> None:
        """Process what the stream has. Windows that are still open stay in the state for the next run."""
        run_available(access.writeStream.foreachBatch(self._write), f"{self.base}/checkpoint")

    def closed(self) -> DataFrame:
        """The windows written so far, each once."""
        return read_output(self.spark, f"{self.base}/counts", COUNTS)

    def still_open(self) -> DataFrame:
        """The counts of windows that may still change; with no more input to come, these are the last ones."""
        return self._counted(self.state.rows())

    def too_late(self) -> int:
        """Rows dropped as too late, over all micro-batches."""
        return self.state.facts().get("late", 0)
