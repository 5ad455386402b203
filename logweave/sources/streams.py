"""Line, file, sequence and topic sources, batch and streaming, plus a source for tailed files.

Streams always carry an explicit schema. The tail source is a Python data
source whose offsets are per-file byte positions: it only ever commits up to
the last complete line, so a half-written line is read once it is finished,
and a restart resumes from the committed positions in the checkpoint.
"""

from __future__ import annotations

import glob
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from logweave.schemas import TOPIC_RECORDS


def line_events(lines: DataFrame, value_col: str = "value", file_col: str | None = None) -> DataFrame:
    """Lines as events: ``headers`` (with ``file`` when known), ``body`` bytes, ingest ``ts``."""
    headers = F.create_map(F.lit("file"), F.col(file_col)) if file_col else \
        F.create_map().cast("map<string,string>")
    return lines.select(headers.alias("headers"), F.encode(F.col(value_col), "UTF-8").alias("body"),
                        F.current_timestamp().alias("ts"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One event per newline-terminated line of the files under ``path``."""
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("f"))
    return line_events(lines, "value", "f")


def read_spool(spark: SparkSession, folder: str, archive_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream each new file of a flat folder once, as line events tagged with the file path.

    Files must not change after they land. With ``archive_dir`` set, finished
    files are moved there by the stream; the folder must then be writable.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder).select("value", F.col("_metadata.file_path").alias("f"))
    return line_events(lines, "value", "f")


def read_blobs(spark: SparkSession, path_glob: str) -> DataFrame:
    """One event per file: header ``file`` = path, body = bytes, ts = modification time."""
    files = spark.read.format("binaryFile").load(path_glob)
    return files.select(F.create_map(F.lit("file"), F.col("path")).alias("headers"),
                        F.col("content").alias("body"), F.col("modificationTime").alias("ts"))


def sequence_source(spark: SparkSession, n: int | None = None, rows_per_batch: int = 1000,
                    partitions: int | None = None) -> DataFrame:
    """Consecutive integers: ``range(n)`` in batch, or an endless stream of ``rows_per_batch`` per trigger."""
    if n is not None:
        return spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "value")
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    return reader.load().select("value", "timestamp")


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Reload records saved with nested types (self-describing Parquet)."""
    return spark.read.parquet(path)


def read_topic(spark: SparkSession, table: str, topic: str, starting_offsets: dict[int, int] | None = None,
               stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of one topic from a topic table, from per-partition starting offsets.

    As a stream, new files appended to the table arrive in later micro-batches.
    """
    if stream:
        reader = spark.readStream.schema(TOPIC_RECORDS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(table)
    else:
        df = spark.read.parquet(table)
    df = df.where(F.col("topic") == topic)
    if starting_offsets:
        cond = F.lit(False)
        for part, off in starting_offsets.items():
            cond = cond | ((F.col("partition") == part) & (F.col("offset") >= off))
        known = list(starting_offsets)
        df = df.where(cond | ~F.col("partition").isin(known))
    return df


def register_source(spark: SparkSession, source_cls: type[DataSource]) -> None:
    """Make a user-defined data source available to ``spark.read.format(name)``."""
    spark.dataSource.register(source_cls)


# --- tailed files ------------------------------------------------------------

TAIL_SCHEMA = "path string, offset long, line string"
# A file's backlog is read in ranges of this size, each by a task of its own.
TAIL_RANGE_BYTES = 64 << 20


@dataclass
class _Range(InputPartition):
    """The lines of a file that begin at ``start`` or later and before ``end``. ``whole`` says that a line begins at ``start``."""

    path: str
    start: int
    end: int
    whole: bool


def _complete_end(path: str, size: int, chunk: int = 1 << 16) -> int:
    """Byte position just after the last newline of a file (0 when it has none)."""
    with open(path, "rb") as fh:
        pos = size
        while pos > 0:
            step = min(chunk, pos)
            fh.seek(pos - step)
            buf = fh.read(step)
            idx = buf.rfind(b"\n")
            if idx >= 0:
                return pos - step + idx + 1
            pos -= step
    return 0


class _TailReader(DataSourceStreamReader):
    def __init__(self, pattern: str, range_bytes: int):
        self.pattern = pattern
        self.range_bytes = range_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        out = {}
        for path in sorted(glob.glob(self.pattern)):
            if os.path.isfile(path):
                out[path] = _complete_end(path, os.path.getsize(path))
        return out

    def partitions(self, start: dict, end: dict):
        parts = []
        for path, stop in end.items():
            begin = start.get(path, 0)
            if stop < begin:  # the file was truncated or replaced: read it again from the start
                begin = 0
            parts += [_Range(path, at, min(at + self.range_bytes, stop), at == begin) for at in range(begin, stop, self.range_bytes)]
        return parts

    def read(self, partition: _Range):
        with open(partition.path, "rb") as fh:
            if partition.whole:
                fh.seek(partition.start)
            else:
                # The line that holds the byte before belongs to an earlier range.
                fh.seek(partition.start - 1)
                fh.readline()
            while (pos := fh.tell()) < partition.end:
                yield (partition.path, pos, fh.readline()[:-1].decode("utf-8", errors="replace"))

    def commit(self, end: dict) -> None:
        return None


class TailSource(DataSource):
    """Streams lines appended to files matching ``path`` (a glob on storage every executor sees)."""

    @classmethod
    def name(cls) -> str:
        return "logweave_tail"

    def schema(self) -> str:
        return TAIL_SCHEMA

    def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
        return _TailReader(self.options["path"], int(self.options.get("rangeBytes", TAIL_RANGE_BYTES)))


def tail_files(spark: SparkSession, pattern: str, range_bytes: int = TAIL_RANGE_BYTES) -> DataFrame:
    """Stream ``(path, offset, line)`` for every complete line appended to matching files, a long backlog in many tasks."""
    register_source(spark, TailSource)
    return spark.readStream.format(TailSource.name()).option("path", pattern).option("rangeBytes", range_bytes).load()
