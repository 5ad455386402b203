"""Stream and batch sinks: preview log, discard, named datasets and user-defined sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.streaming import StreamingQuery

from logweave.streaming.runner import run_available


def write_log(stream: DataFrame, checkpoint: str, rows: int = 20) -> StreamingQuery:
    """Print a bounded preview of every micro-batch (for watching a flow, not for storage)."""
    writer = stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    return run_available(writer, checkpoint)


def write_null(df: DataFrame) -> int:
    """Run the whole plan and discard the rows; returns how many rows went through."""
    obs = Observation("discarded")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def write_dataset(df: DataFrame, table: str, path: str | None = None, mode: str = "append") -> None:
    """Append rows to a named table in the catalog (stored as Parquet at ``path`` when given)."""
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def stream_to_dataset(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a named table; the checkpoint makes each batch land once."""
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).toTable(table))
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def register_sink(spark: SparkSession, sink_cls: type[DataSource]) -> None:
    """Make a user-defined sink available to ``df.write.format(name)`` and ``writeStream``."""
    spark.dataSource.register(sink_cls)
