"""Silences of users from a stream of requests, final once no late request can change them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.windows import ranged_previous
from logweave.streaming.runner import NumberedState, batch_name, read_output, run_available, run_tag, write_batch

SILENCES = "user_id long, silent_from timestamp, silent_until timestamp, gap_seconds long"
_TIMES = "user_id long, ts timestamp"


class Silences:
    """Times for which a user made no request for more than ``timeout`` seconds, kept under ``base``.

    Requests may come up to ``allowed`` seconds late, so a silence is final when the latest request is that much later than
    its end. The state holds each user's requests since then and the last one before. A micro-batch's requests are paired in
    ranges of users and time, so a busy user is no single task.
    """

    def __init__(self, spark: SparkSession, base: str, timeout: int = 86400, allowed: int = 3600):
        self.spark, self.base, self.timeout, self.allowed = spark, base, timeout, allowed
        self.state = NumberedState(spark, f"{base}/state", _TIMES)

    def _gaps(self, times: DataFrame) -> DataFrame:
        paired = ranged_previous(times, ["user_id"], ["ts"], F.col("ts"), "before")
        return self._long(paired.select("user_id", F.col("before").alias("silent_from"), F.col("ts").alias("silent_until")), F.unix_micros("silent_until"))

    def _long(self, silences: DataFrame, end: Column) -> DataFrame:
        gap = end - F.unix_micros("silent_from")
        return silences.where(gap > self.timeout * 1_000_000).withColumn("gap_seconds", F.floor(gap / 1_000_000).cast("long"))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        final_before = self.state.facts(batch_id - 1).get("final", 0)
        known = batch.where("user_id is not null").select("user_id", "ts")
        latest = known.agg(F.unix_micros(F.max("ts"))).first()[0]
        final = max(final_before, (latest or 0) - self.allowed * 1_000_000)
        us = F.unix_micros("ts")
        times = self.state.rows(batch_id - 1).union(known.where(us > final_before)).distinct().persist()
        try:
            found = self._gaps(times).where((F.unix_micros("silent_until") > final_before) & (F.unix_micros("silent_until") <= final))
            write_batch(found, f"{self.base}/silences", batch_name(run_tag(self.base), batch_id))
            last = times.where(us <= final).groupBy("user_id").agg(F.max("ts").alias("ts"))
            self.state.save(batch_id, times.where(us > final).union(last), final=final)
        finally:
            times.unpersist()

    def run(self, access: DataFrame) -> None:
        """Process what the stream has."""
        run_available(access.writeStream.foreachBatch(self._write), f"{self.base}/checkpoint")

    def final(self) -> DataFrame:
        """Silences that no late request can change, each written once."""
        return read_output(self.spark, f"{self.base}/silences", SILENCES)

    def open(self) -> DataFrame:
        """Silences that ended too recently to be final, and those that last until now, without an end."""
        final, times = self.state.facts().get("final", 0), self.state.rows()
        recent = self._gaps(times).where(F.unix_micros("silent_until") > final)
        last = times.groupBy("user_id").agg(F.max("ts").alias("silent_from"))
        lasting = self._long(last.withColumn("silent_until", F.lit(None).cast("timestamp")), F.lit(final))
        return recent.unionByName(lasting)
