"""Export formats and their readers: delimited text, key/value pair files, nested
records, Avro, JDBC, plus the binary event shape for whole files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.text import escape_field

NULL_TOKEN = "\\N"
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
AVRO_SHORT_NAME = "avro"
AVRO_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"


def blob_events(files: DataFrame) -> DataFrame:
    """One event per file: header ``file`` = path, body = the bytes unchanged, ts = modified."""
    return files.select(F.create_map(F.lit("file"), F.col("path")).alias("headers"),
                        F.col("content").alias("body"), F.col("modified").alias("ts"))


def render_field(df: DataFrame, name: str):
    """A column rendered as text: numbers in decimal, timestamps in UTC with microseconds."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        col = F.date_format(col, TEXT_TIMESTAMP_FORMAT)
    return escape_field(col, NULL_TOKEN)


def write_delimited_text(df: DataFrame, columns: Sequence[str], path: str, sep: str = "\t") -> None:
    """One escaped, separator-joined line per row, written as plain text files."""
    line = F.concat_ws(sep, *[render_field(df, c) for c in columns]).alias("value")
    df.select(line).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files split on '\\n' only, so a carriage return inside a line survives."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def unescape_field(text: str) -> str | None:
    """Inverse of the text export's escaping for one field (``\\N`` is null)."""
    if text == NULL_TOKEN:
        return None
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            nxt = text[i + 1]
            out.append({"\\": "\\", "t": "\t", "r": "\r", "n": "\n"}.get(nxt, "\\" + nxt))
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Save (key, value) as binary pairs in SequenceFile format; a null value becomes zero bytes."""
    pairs = df.select(F.encode(F.col(key), "UTF-8").alias("k"),
                      F.coalesce(F.encode(F.col(value), "UTF-8"), F.lit(b"").cast("binary")).alias("v"))
    pairs.rdd.map(lambda r: (bytearray(r.k), bytearray(r.v))).saveAsSequenceFile(path)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Binary pairs read back and decoded as UTF-8 text: key, value."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.BytesWritable",
                                          "org.apache.hadoop.io.BytesWritable")
    raw = rdd.map(lambda kv: (bytes(kv[0]), bytes(kv[1]))).toDF("k binary, v binary")
    return raw.select(F.col("k").cast("string").alias("key"), F.col("v").cast("string").alias("value"))


def user_request_records(access: DataFrame) -> DataFrame:
    """One nested record per user: the distinct requests as structs ordered by (ts, req_id)."""
    reqs = access.where(F.col("user_id").isNotNull()).dropDuplicates(["req_id"])
    items = F.struct("ts", "req_id", "url", "status")
    grouped = reqs.groupBy("user_id").agg(F.sort_array(F.collect_list(items)).alias("_r"))
    ordered = F.transform("_r", lambda x: F.struct(x["req_id"].alias("req_id"), x["ts"].alias("ts"),
                                                   x["url"].alias("url"), x["status"].alias("status")))
    return grouped.select("user_id", ordered.alias("requests"))


def write_objects(df: DataFrame, path: str) -> None:
    """Save whole records, nested lists and structs included, in a self-describing format."""
    df.write.mode("errorifexists").parquet(path)


def _avro_type(dtype: T.DataType):
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.FloatType):
        return "float"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.BinaryType):
        return "bytes"
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return {"type": "long", "logicalType": "timestamp-micros"}
    if isinstance(dtype, T.DateType):
        return {"type": "int", "logicalType": "date"}
    raise TypeError(f"no Avro mapping for {dtype.simpleString()}")


def avro_schema(schema: T.StructType, name: str = "record") -> str:
    """An explicit Avro record schema for a flat Spark schema; every field nullable."""
    fields = [{"name": f.name, "type": ["null", _avro_type(f.dataType)], "default": None} for f in schema.fields]
    return json.dumps({"type": "record", "name": name, "fields": fields})


class FormatUnavailable(RuntimeError):
    """Raised when the engine has no reader or writer for a requested format."""


def _avro_format(spark: SparkSession) -> str:
    for name in (AVRO_SHORT_NAME, AVRO_CLASS_NAME):
        try:
            spark.read.format(name).schema("x long").load()
        except Exception as exc:  # probing the data source registry
            text = str(exc)
            if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text:
                continue
        return name
    raise FormatUnavailable("Avro is not available in this Spark installation")


def write_avro(df: DataFrame, path: str) -> None:
    """Write Avro container files with an explicit schema."""
    fmt = _avro_format(df.sparkSession)
    df.write.format(fmt).option("avroSchema", avro_schema(df.schema)).mode("errorifexists").save(path)


def read_avro(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Avro files back with the Spark schema they were written from."""
    fmt = _avro_format(spark)
    return spark.read.format(fmt).option("avroSchema", avro_schema(schema)).schema(schema).load(path)


def write_jdbc(df: DataFrame, url: str, table: str) -> None:
    """Store rows in a database table, replacing its contents on rerun."""
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str) -> DataFrame:
    return spark.read.jdbc(url, table)
