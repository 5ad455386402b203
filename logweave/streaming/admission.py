"""Flash-sale admission over a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.admission import admit
from logweave.streaming.runner import NumberedState, batch_name, read_output, run_available, run_tag, write_batch

DECISIONS = "request_id long, item_id long, user_id long, admitted boolean, reason string"


class Admission:
    """Decides requests in the order (ts, request_id) within a micro-batch, and micro-batches one after the other.

    The state is what each user has taken of each item. A batch is decided by the same parallel steps as a whole
    table, with the stock and the limits that earlier batches have left.
    """

    def __init__(self, items: DataFrame, base: str):
        self.items, self.base, self.spark = items, base, items.sparkSession
        self.state = NumberedState(self.spark, f"{base}/state", "item_id long, user_id long, taken long")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        taken, name = self.state.rows(batch_id - 1), batch_name(run_tag(self.base), batch_id)
        decided = admit(batch, self.items, taken)
        write_batch(decided, f"{self.base}/decisions", name)
        # Read back, so that the state agrees with what was written.
        stored = read_output(self.spark, f"{self.base}/decisions", f"{DECISIONS}, batch string").where((F.col("batch") == name) & F.col("admitted"))
        sizes = stored.join(batch.select("request_id", F.col("qty").cast("long").alias("taken")), "request_id").select("item_id", "user_id", "taken")
        self.state.save(batch_id, taken.unionByName(sizes).groupBy("item_id", "user_id").agg(F.sum("taken").alias("taken")))

    def run(self, requests: DataFrame) -> None:
        """Decide what the stream has."""
        run_available(requests.writeStream.foreachBatch(self._write), f"{self.base}/checkpoint")

    def decisions(self) -> DataFrame:
        return read_output(self.spark, f"{self.base}/decisions", DECISIONS)
