"""Batch and stream scans of Parquet tables."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession

from logweave import paths
from logweave.schemas import BY_NAME
from logweave.session import apply_runtime_settings, table_path


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a Parquet dataset; a column list is pruned at the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def load(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan the table ``name`` of a data folder with its declared schema when known.

    Every time rule of the jobs is stated in UTC, so the session time zone is
    pinned to UTC here, where every job starts.
    """
    apply_runtime_settings(spark)
    path = table_path(data_dir, name)
    schema = BY_NAME.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a file or a folder.

    The streaming file source lists a folder; a single landed file is
    addressed with a one-file glob so the same call works for both.
    """
    if not _glob.has_magic(path) and paths.is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream with its explicit schema."""
    apply_runtime_settings(spark)
    reader = spark.readStream.schema(BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(spark, table_path(data_dir, name)))
