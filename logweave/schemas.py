"""Explicit schemas of the log and event tables.

Streams and parsers never infer a schema: a stream's schema is fixed at its
first start, and inference on dirty input guesses differently from one landing
to the next.
"""

from pyspark.sql import types as T

ACCESS_LOG = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referrer", T.StringType()),
])

RAW_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

SENT_MESSAGES = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
])

CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

KV_SNAPSHOT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
])

KV_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("if_seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

SALE_STOCK = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("stock", T.IntegerType()),
    T.StructField("per_user_limit", T.IntegerType()),
    T.StructField("opens_at", T.TimestampType()),
    T.StructField("closes_at", T.TimestampType()),
])

SALE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_at", T.TimestampType()),
    T.StructField("tier", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

FILE_MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("md5", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SERVICE_LOG = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Canonical line/blob event: open headers, opaque body, event or ingest time.
EVENT = T.StructType([
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

BY_NAME = {
    "access_log": ACCESS_LOG,
    "raw_lines": RAW_LINES,
    "topic_records": TOPIC_RECORDS,
    "sent_messages": SENT_MESSAGES,
    "consumer_commits": CONSUMER_COMMITS,
    "kv_snapshot": KV_SNAPSHOT,
    "kv_commands": KV_COMMANDS,
    "sale_stock": SALE_STOCK,
    "sale_requests": SALE_REQUESTS,
    "user_profiles": USER_PROFILES,
    "landed_files": LANDED_FILES,
    "file_manifest": FILE_MANIFEST,
    "service_log": SERVICE_LOG,
}
