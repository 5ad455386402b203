"""Jobs over topic tables, consumer commits and the producers' send log."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import tokenize
from logweave.functions.json import parse_json_text, string_field
from logweave.operators import topics
from logweave.operators.search import query_terms
from logweave.operators.tables import VersionedTable
from logweave.operators.windows import ranged_previous, ranged_running
from logweave.session import work_dir
from logweave.sources.tables import load, stream_table
from logweave.streaming.buckets import BucketedTable, one_per_key
from logweave.streaming.drain import CappedDrain
from logweave.streaming.runner import FirstPerKey, batch_name, read_output, run_available, run_tag, write_batch

DELIVERED_COLUMNS = "group_id string, topic string, partition int, offset long, msg_id string"
COMMIT_COLUMNS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"

# msg_id of a stored record as DuckDB sees it: the string field of a valid JSON object.
MSG_ID_SQL = """CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
     AND json_type(decode(value), '$.msg_id') = 'VARCHAR'
  THEN json_extract_string(decode(value), '$.msg_id') END"""

POSITIONS_SQL = """
WITH latest AS (
  SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS committed
  FROM consumer_commits GROUP BY ALL),
subs AS (SELECT DISTINCT group_id, topic FROM consumer_commits),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL),
pos AS (
  SELECT s.group_id, p.topic, p."partition", coalesce(l.committed, 0) AS committed, p.end_offset
  FROM subs s JOIN parts p ON s.topic = p.topic
  LEFT JOIN latest l ON l.group_id = s.group_id AND l.topic = p.topic AND l."partition" = p."partition")
"""


def _records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, data_dir, "topic_records", columns)


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = load(spark, data_dir, "consumer_commits")
    return topics.current_positions(commits, _records(spark, data_dir, ["topic", "partition", "offset"]))


def publish_access(spark: SparkSession, access: DataFrame, table_path: str, partitions: int = 8) -> None:
    """Append access rows to the ``access`` topic: key is the user id, order is arrival.

    Offsets continue from the end offsets already stored at ``table_path``.
    """
    from logweave import paths
    base = None
    if paths.exists(spark, table_path):
        base = topics.end_offsets(spark.read.parquet(table_path).where(F.col("topic") == "access"))
    records = topics.assign_offsets(
        access, "access", partitions, F.col("user_id"), ["landed_at", "req_id"], base)
    out = records.select("topic", "partition", "offset", "req_id",
                         F.col("user_id").cast("string").alias("key"), F.col("landed_at").alias("ts"))
    topics.write_topic(out, table_path)


TOPIC_PUBLISH_SQL = """
SELECT 'access' AS topic, CAST(coalesce(user_id % 8 + CASE WHEN user_id % 8 < 0 THEN 8 ELSE 0 END, 0) AS INTEGER)
         AS "partition",
       row_number() OVER (PARTITION BY coalesce(user_id % 8 + CASE WHEN user_id % 8 < 0 THEN 8 ELSE 0 END, 0)
                          ORDER BY landed_at, req_id) - 1 AS "offset",
       req_id, CAST(user_id AS VARCHAR) AS key, landed_at AS ts
FROM access_log
"""


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every access row to an 8-partition topic table and read the table back."""
    path = work_dir(spark, "topic_access")
    publish_access(spark, load(spark, data_dir, "access_log"), path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "req_id", "key", "ts")


TOPIC_CONSUME_SQL = POSITIONS_SQL + f"""
SELECT p.group_id, r.topic, r."partition", r."offset", {MSG_ID_SQL} AS msg_id
FROM topic_records r JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE r."offset" >= p.committed
"""


class GroupDelivery:
    """``foreachBatch`` writer delivering a micro-batch of records to one consumer group.

    Records at or after the group's position are written as this batch's
    partition of the group's output; only then are the group's new next
    offsets appended to its commit table, so a failure between the two
    redelivers the batch (overwriting the same partition) rather than losing it.
    """

    def __init__(self, group: str, positions: DataFrame, out: str, commits: str, run: str):
        self.group = group
        self.positions = positions
        self.out = out
        self.commits = commits
        self.run = run

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = batch_name(self.run, batch_id)
        rows = topics.consume(batch, self.positions).select(
            "group_id", "topic", "partition", "offset", topics.message_id("value").alias("msg_id")).persist()
        try:
            write_batch(rows, self.out, name)
            nxt = rows.groupBy("group_id", "topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            write_batch(nxt.withColumn("committed_at", F.current_timestamp()), self.commits, name)
        finally:
            rows.unpersist()


def start_group(spark: SparkSession, data_dir: str, group: str, base: str):
    """Start one consumer group's checkpointed stream over the topic table.

    The group's starting positions are its latest commits, including the
    ones this job committed on an earlier run. Returns the running query.
    """
    commits = load(spark, data_dir, "consumer_commits")
    own = f"{base}/{group}/commits"
    commits = commits.unionByName(read_output(spark, own, COMMIT_COLUMNS))
    records = _records(spark, data_dir, ["topic", "partition", "offset"])
    positions = topics.current_positions(commits.where(F.col("group_id") == group), records)
    ckpt = f"{base}/{group}/checkpoint"
    sink = GroupDelivery(group, positions, f"{base}/{group}/out", own, run_tag(ckpt))
    # The group's own topics and lowest offsets reach the scan, so what it has read long ago is skipped.
    lowest = positions.groupBy("topic").agg(F.min("committed").alias("low")).collect()
    unread = functools.reduce(lambda a, b: a | b, [(F.col("topic") == r.topic) & (F.col("offset") >= r.low) for r in lowest], F.lit(False))
    stream = stream_table(spark, data_dir, "topic_records").select("topic", "partition", "offset", "value").where(unread)
    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def consume_group(spark: SparkSession, data_dir: str, group: str, base: str) -> str:
    """Run one consumer group's stream to the end of the topic; returns its output folder."""
    await_all([start_group(spark, data_dir, group, base)])
    return f"{base}/{group}/out"


def _group_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """The names of all groups: small metadata from the commits table."""
    return sorted(r.group_id for r in load(spark, data_dir, "consumer_commits", ["group_id"]).distinct().collect())


def _union(parts: list[DataFrame], spark: SparkSession, columns: str) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts, spark.createDataFrame([], columns))


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored record delivered to every subscribed group from its committed position.

    One checkpointed stream per group. A group that has read everything delivers nothing.
    """
    base = work_dir(spark, "consumers")
    groups = _group_ids(spark, data_dir)
    await_all([start_group(spark, data_dir, g, base) for g in groups])
    return _union([read_output(spark, f"{base}/{g}/out", DELIVERED_COLUMNS) for g in groups], spark, DELIVERED_COLUMNS)


CONSUMER_GROUP_STREAM_SQL = POSITIONS_SQL + """
SELECT p.group_id, p.topic, p."partition", p.committed AS start_offset, count(r."offset") AS delivered,
       coalesce(max(r."offset") + 1, p.committed) AS next_offset
FROM pos p LEFT JOIN topic_records r ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.committed
GROUP BY p.group_id, p.topic, p."partition", p.committed
"""


def group_progress(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Where each group started, what it received since and the offset it committed last, from the outputs under ``base``."""
    groups = _group_ids(spark, data_dir)
    delivered = _union([read_output(spark, f"{base}/{g}/out", DELIVERED_COLUMNS) for g in groups], spark, DELIVERED_COLUMNS)
    commits = _union([read_output(spark, f"{base}/{g}/commits", COMMIT_COLUMNS) for g in groups], spark, COMMIT_COLUMNS)
    keys = ["group_id", "topic", "partition"]
    counts = delivered.groupBy(*keys).agg(F.count(F.lit(1)).alias("delivered"))
    last = commits.groupBy(*keys).agg(F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("next_offset"))
    return (_positions(spark, data_dir).join(counts, keys, "left").join(last, keys, "left")
            .select(*keys, F.col("committed").alias("start_offset"), F.coalesce("delivered", F.lit(0)).alias("delivered"),
                    F.coalesce("next_offset", "committed").alias("next_offset")))


def consumer_group_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consumer group as its own restartable stream: start, records received and next offset per partition."""
    base = work_dir(spark, "consumer-groups")
    await_all([start_group(spark, data_dir, g, base) for g in _group_ids(spark, data_dir)])
    return group_progress(spark, data_dir, base)


REPROCESSED_RECORDS_SQL = f"""
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS hi FROM topic_records GROUP BY 1, 2),
moves AS (SELECT group_id, topic, "partition", next_offset, lag(next_offset, 1, 0) OVER w AS before, lead(next_offset) OVER w IS NULL AS last
          FROM consumer_commits WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, next_offset)),
spans AS (SELECT group_id, topic, "partition", before AS lo, next_offset AS hi FROM moves
          UNION ALL SELECT group_id, m.topic, m."partition", next_offset, hi FROM moves m JOIN ends e ON e.topic = m.topic AND e."partition" = m."partition" WHERE last)
SELECT s.group_id, r.topic, r."partition", r."offset", count(*) AS times, any_value({MSG_ID_SQL}) AS msg_id
FROM topic_records r JOIN spans s ON s.topic = r.topic AND s."partition" = r."partition" AND r."offset" >= lo AND r."offset" < hi
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

OFFSET_BLOCK = 4096


def repeated_spans(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """(group_id, topic, partition, start, until, times): offset ranges that a group goes through more than once.

    Every commit ends a pass from the position before it, and a last pass leads to the partition's end. Passes are
    laid over each other by adding 1 where one begins and taking 1 away where it ends.
    """
    keys = ["group_id", *topics.PARTITION_KEYS]
    moves = ranged_previous(commits, keys, ["committed_at", "next_offset"], F.col("next_offset"), "before")
    passes = moves.select(*keys, F.coalesce("before", F.lit(0)).alias("start"), F.col("next_offset").alias("until"))
    last = commits.groupBy(*keys).agg(F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("start"))
    passes = passes.union(last.join(ends, topics.PARTITION_KEYS).select(*keys, "start", F.col("end_offset").alias("until"))).where("start < until")
    edges = passes.select(*keys, F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                  F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))))
    depth = ranged_running(edges.groupBy(*keys, "at").agg(F.sum("change").alias("change")), keys, ["at"], "_n", {"times": "change"})
    laid = ranged_previous(depth, keys, ["at"], F.struct("at", "times"), "open")
    return laid.where("open.times > 1").select(*keys, F.col("open.at").alias("start"), F.col("at").alias("until"), F.col("open.times").alias("times"))


def reprocessed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that a consumer group processes more than once because its committed offset went back."""
    records = _records(spark, data_dir, ["topic", "partition", "offset", "value"])
    spans = repeated_spans(load(spark, data_dir, "consumer_commits"), topics.end_offsets(records))
    # Ranges meet records by blocks of offsets, so no record is compared with all ranges of its partition.
    first, last = (F.floor(c / OFFSET_BLOCK) for c in (F.col("start"), F.col("until") - 1))
    blocks = spans.withColumn("block", F.explode(F.sequence(first, last)))
    placed = records.withColumn("block", F.floor(F.col("offset") / OFFSET_BLOCK))
    return (placed.join(blocks, [*topics.PARTITION_KEYS, "block"]).where("offset >= start and offset < until")
            .select("group_id", "topic", "partition", "offset", "times", topics.message_id("value").alias("msg_id")))


RATE_LIMITED_TOPIC_DRAIN_CAP = 10_000


def rate_limited_topic_drain(spark: SparkSession, data_dir: str, cap: int = RATE_LIMITED_TOPIC_DRAIN_CAP) -> DataFrame:
    """All topics copied to a store in micro-batches of at most ``cap`` records."""
    drain = CappedDrain(_records(spark, data_dir), work_dir(spark, "topic-drain"), cap)
    drain.run()
    return drain.stored().select("topic", "partition", "offset", "key", "value", "timestamp", "batch")


CONSUMER_LAG_SQL = POSITIONS_SQL + """
SELECT group_id, topic, "partition", committed, end_offset, end_offset - committed AS lag FROM pos
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed position, end offset and lag per consumer group and partition."""
    return topics.consumer_lag(_positions(spark, data_dir))


DELIVERY_AUDIT_SQL = f"""
WITH s AS (SELECT msg_id, count(*) AS attempts, min(topic) AS topic FROM sent_messages GROUP BY msg_id),
r AS (SELECT msg_id, count(*) AS stored, min(topic) AS topic FROM
        (SELECT {MSG_ID_SQL} AS msg_id, topic FROM topic_records) WHERE msg_id IS NOT NULL GROUP BY msg_id)
SELECT coalesce(s.msg_id, r.msg_id) AS msg_id, coalesce(s.topic, r.topic) AS topic,
       coalesce(s.attempts, 0) AS attempts, coalesce(r.stored, 0) AS stored,
       CASE WHEN coalesce(s.attempts, 0) > 0 AND coalesce(r.stored, 0) = 0 THEN 'lost'
            WHEN coalesce(s.attempts, 0) = 0 THEN 'unexpected'
            WHEN r.stored > 1 THEN 'duplicated' ELSE 'ok' END AS status
FROM s FULL JOIN r ON s.msg_id = r.msg_id
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message id of the send log or the topic: ok, lost, duplicated or unexpected."""
    sent = load(spark, data_dir, "sent_messages", ["msg_id", "topic"])
    received = _records(spark, data_dir, ["topic", "value"]).select(
        topics.message_id("value").alias("msg_id"), "topic")
    return topics.audit_delivery(sent, received)


MESSAGE_DEDUP_SQL = f"""
WITH m AS (SELECT {MSG_ID_SQL} AS msg_id, topic, "partition", "offset", "timestamp" FROM topic_records)
SELECT msg_id, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY "timestamp", topic, "partition", "offset") AS rn
  FROM m WHERE msg_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT msg_id, topic, "partition", "offset", "timestamp" FROM m WHERE msg_id IS NULL
"""


COPY_ORDER = ["timestamp", "topic", "partition", "offset"]


def deduplicate(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Store each message id of a topic stream once, by its earliest copy; records without an id are all kept.

    A copy that arrives in any later micro-batch, or after a restart, is dropped unless it is
    earlier than the stored one, which it then replaces.
    """
    keys = ["msg_id", "place"]
    columns = "msg_id string, place string, topic string, partition int, offset long, timestamp timestamp"
    table = BucketedTable(stream.sparkSession, root, columns, keys, one_per_key(keys, COPY_ORDER))
    # Records without an id differ by their place in the topic.
    place = F.when(F.col("msg_id").isNull(), F.concat_ws("/", "topic", "partition", "offset"))
    messages = stream.withColumn("msg_id", topics.message_id("value")).withColumn("place", place)
    run_available(messages.writeStream.foreachBatch(table.sink()), checkpoint)
    return table.read().drop("place")


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages read as a stream with redelivered copies dropped, earliest stored copy kept."""
    base = work_dir(spark, "deduped_messages")
    return deduplicate(stream_table(spark, data_dir, "topic_records"), f"{base}/table", f"{base}/checkpoint")


RETENTION_CUTOFF = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)

RETENTION_CLEANUP_SQL = POSITIONS_SQL + """
, floor AS (SELECT topic, "partition", min(committed) AS fl FROM pos GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r."timestamp" FROM topic_records r
LEFT JOIN floor f ON r.topic = f.topic AND r."partition" = f."partition"
WHERE NOT (r."timestamp" < TIMESTAMPTZ '2025-03-07 00:00:00+00' AND (f.fl IS NULL OR r."offset" < f.fl))
"""


def retention_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop old records every subscribed group consumed; publish the rest as a new version."""
    records = _records(spark, data_dir)
    kept = topics.retain(records, _positions(spark, data_dir), F.lit(RETENTION_CUTOFF))
    table = VersionedTable(spark, work_dir(spark, "topic_retention"))
    table.write(kept, partition_by=["topic", "partition"])
    return table.read().select("topic", "partition", "offset", "timestamp")


OFFSET_SEEK_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM topic_records
WHERE topic = 'orders' AND "partition" = 3 AND "offset" BETWEEN 5 AND 25
"""


def offset_seek(spark: SparkSession, data_dir: str, topic: str = "orders", partition: int = 3,
                start: int = 5, end: int = 25) -> DataFrame:
    """Store the topic partitioned and offset-sorted, then read one partition's offset range."""
    path = work_dir(spark, "topic_store")
    topics.write_topic(_records(spark, data_dir), path, mode="errorifexists")
    found = topics.seek(spark.read.parquet(path), topic, partition, start, end)
    return found.select("topic", "partition", "offset", "key", "value", "timestamp")


TOPIC_LOG_SEARCH_SQL = f"""
WITH m AS (
  SELECT {MSG_ID_SQL} AS msg_id,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value), '$.line') = 'VARCHAR'
              THEN json_extract_string(decode(value), '$.line') END AS line,
         "partition", "offset", "timestamp", topic
  FROM topic_records WHERE topic = 'app-logs'),
k AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY "timestamp", "partition", "offset") AS rn
  FROM m WHERE msg_id IS NOT NULL AND line IS NOT NULL) WHERE rn = 1)
SELECT msg_id, "partition", "offset",
       CAST(len(list_filter(regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}]+'), lambda x: x = 'checkout')) AS INTEGER) AS tf
FROM k WHERE list_contains(regexp_extract_all(lower(line), '[\\p{{L}}\\p{{N}}]+'), 'checkout')
"""


MESSAGE_COLUMNS = "msg_id string, timestamp timestamp, partition int, offset long, line string"


def log_messages(records: DataFrame, topic: str = "app-logs") -> DataFrame:
    """Log messages of a topic with a string msg_id and line, redelivered copies dropped."""
    v = parse_json_text(F.col("value"))
    msgs = (records.where(F.col("topic") == topic)
            .select(string_field(v, "msg_id").alias("msg_id"), string_field(v, "line").alias("line"),
                    "partition", "offset", "timestamp")
            .where(F.col("msg_id").isNotNull() & F.col("line").isNotNull()))
    return topics.first_copies(msgs, "msg_id", ["timestamp", "partition", "offset"], ["line"])


def message_postings(msgs: DataFrame) -> DataFrame:
    """Postings of log messages: term, msg_id, partition, offset, tf."""
    toks = msgs.select("msg_id", "partition", "offset", F.explode(tokenize("line")).alias("term"))
    return toks.groupBy("term", "msg_id", "partition", "offset").agg(F.count(F.lit(1)).cast("int").alias("tf"))


class MessageIndexer:
    """``foreachBatch`` writer: new (not yet seen) log messages, then their postings, per batch."""

    def __init__(self, base: str, run: str):
        self.messages = FirstPerKey(f"{base}/messages", ["msg_id"], log_messages, run)
        self.base = base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = self.messages(batch, batch_id)
        spark = batch.sparkSession
        new = read_output(spark, f"{self.base}/messages", f"{MESSAGE_COLUMNS}, batch string").where(F.col("batch") == name)
        write_batch(message_postings(new).sortWithinPartitions("term"), f"{self.base}/postings", name)


def topic_log_search(spark: SparkSession, data_dir: str, keyword: str = "checkout") -> DataFrame:
    """End to end: consume app logs from the topic, drop redeliveries, index them, look up a keyword."""
    base = work_dir(spark, "topic_log_index")
    ckpt = f"{base}/checkpoint"
    stream = stream_table(spark, data_dir, "topic_records").select(
        "topic", "partition", "offset", "value", "timestamp")
    run_available(stream.writeStream.foreachBatch(MessageIndexer(base, run_tag(ckpt))), ckpt)
    terms = query_terms(spark, keyword)
    index = read_output(spark, f"{base}/postings", "term string, msg_id string, partition int, offset long, tf int")
    return index.where(F.col("term").isin(terms)).select("msg_id", "partition", "offset", "tf")


TOPIC_REPLAY_SQL = """
SELECT r.* FROM topic_records r JOIN (
  SELECT topic, "partition", min("offset") AS start FROM topic_records
  WHERE timestamp >= TIMESTAMPTZ '2025-03-07 00:00:00+00' GROUP BY topic, "partition") s
ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start
"""


def offsets_at(records: DataFrame, since: dt.datetime) -> DataFrame:
    """(topic, partition, start): the smallest offset at or after a point in time; partitions without one are left out."""
    return (records.where(F.col("timestamp") >= F.lit(since)).groupBy("topic", "partition")
            .agg(F.min("offset").alias("start")))


def replay(stream: DataFrame, starts: DataFrame, target: str, checkpoint: str) -> None:
    """Append to ``target`` every record of a topic stream from the offsets in ``starts`` on (topic, partition, start).

    No consumer group's position is read or changed.
    """
    # One row per topic partition; a topic has far fewer partitions than a task has room for.
    records = stream.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("start")).drop("start")
    run_available(records.writeStream.format("parquet").option("path", target), checkpoint)


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """All topics again from 7 March 2025 on, so that a consumer can redo its work."""
    base = work_dir(spark, "replay")
    starts = offsets_at(load(spark, data_dir, "topic_records"), dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc))
    stream = stream_table(spark, data_dir, "topic_records")
    replay(stream, starts, f"{base}/records", f"{base}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{base}/records")
