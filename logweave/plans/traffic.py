"""Reports on web traffic: visits, latency percentiles, a log fit for sharing, and the layout of the stored table."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.udfs import combine_udaf
from logweave.operators.windows import blocked_last_before
from logweave.plans.diagnosis import DELIMITED_SQL
from logweave.session import work_dir
from logweave.sources.parsers import delimited_fields
from logweave.sources.tables import load
from logweave.staging import staged

IDLE_MINUTES = 30
# Bounds of neighbouring latency buckets differ by this factor, which keeps a percentile within 0.5%.
BUCKET_GROWTH = 1.01
SHARES = (50, 95, 99)
# The bucket of infinite latencies; the largest finite one has a number below 100,000.
INFINITE = 1 << 20
# Summaries of users keep up to 2^14 hashed ids, which estimates a count within 1% as a rule and is exact below that.
USER_SUMMARY_BITS = 14
RETURN_DAYS = 6


USER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (req_id) * FROM access_log WHERE user_id IS NOT NULL),
f AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, req_id)),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts, req_id) AS n FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       arg_min(url, struct_pack(ts := ts, req_id := req_id)) AS entry_url,
       arg_max(url, struct_pack(ts := ts, req_id := req_id)) AS exit_url
FROM s GROUP BY user_id, n
"""


def sessions(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Visits in ``requests`` (req_id, ts, user_id, url), which end after ``idle_minutes`` without a request.

    Rows are cut into ranges of user and time, so a busy user's requests are spread over many tasks.
    """
    ordered = requests.where("user_id is not null").dropDuplicates(["req_id"]).withColumn("at", F.struct("ts", "req_id"))
    ranged = staged(ordered.repartitionByRange("user_id", "at").withColumn("range", F.spark_partition_id()), "sessions")
    seen = blocked_last_before(ranged, ["user_id"], "at", F.col("range"), F.col("at"), "before")
    idle = F.unix_micros("ts") - F.unix_micros("before.ts") > idle_minutes * 60_000_000
    seen = staged(seen.withColumn("opening", F.when(F.col("before").isNull() | idle, F.col("at"))), "sessions")
    opened = blocked_last_before(seen, ["user_id"], "at", F.col("range"), F.col("opening"), "opened")
    first = F.coalesce("opening", "opened")
    return (opened.groupBy("user_id", first.alias("first")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("requests"),
        F.min_by("url", "at").alias("entry_url"), F.max_by("url", "at").alias("exit_url"))
        .select("user_id", F.col("first.ts").alias("session_start"), "session_end", "requests", "entry_url", "exit_url"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits to the web hosts."""
    return sessions(load(spark, data_dir, "access_log", ["req_id", "ts", "user_id", "url"]))


def _percentiles(buckets: dict[int | None, int]) -> list[float]:
    """The middle of the bucket that holds each percentile; the bucket None holds zeros."""
    total, out, seen = sum(buckets.values()), [], 0
    ranks = [-(-p * total // 100) for p in SHARES]
    for bucket in sorted(buckets, key=lambda b: -math.inf if b is None else b):
        seen += buckets[bucket]
        while len(out) < len(ranks) and seen >= ranks[len(out)]:
            out.append(0.0 if bucket is None else math.inf if bucket == INFINITE else 2 * BUCKET_GROWTH ** bucket / (1 + BUCKET_GROWTH))
    return out


def _add_bucket(state: dict, item: dict) -> dict:
    state[item["bucket"]] = state.get(item["bucket"], 0) + item["n"]
    return state


def _add_state(state: dict, other: dict) -> dict:
    for bucket, n in other.items():
        state[bucket] = state.get(bucket, 0) + n
    return state


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile latency per host and day, from counts in buckets that can be merged."""
    access = load(spark, data_dir, "access_log", ["req_id", "ts", "host", "latency_ms"]).dropDuplicates(["req_id"])
    x = F.col("latency_ms")
    usable = access.where(x.isNotNull() & ~F.isnan(x) & (x >= 0))
    bucket = F.when(x == math.inf, INFINITE).when(x > 0, F.ceil(F.log(x) / math.log(BUCKET_GROWTH)))
    counts = (usable.groupBy("host", F.to_date("ts").alias("day"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
              .select("host", "day", F.struct("bucket", "n").alias("item")))
    merged = combine_udaf(counts, ["host", "day"], "item", lambda item: _add_bucket({}, item), _add_bucket, _add_state,
                          "array<double>", lambda state: [float(sum(state.values())), *_percentiles(state)])
    return merged.select("host", "day", F.col("result")[0].cast("long").alias("requests"),
                         *[F.col("result")[i + 1].alias(f"p{p}") for i, p in enumerate(SHARES)])


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hex; null for null and empty texts."""
    key = secret.encode() if len(secret.encode()) <= 64 else hashlib.sha256(secret.encode()).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.when(text != "", F.sha2(F.concat(outer, first), 256))


def pseudonymous(requests: DataFrame, secret: str) -> DataFrame:
    """``requests`` once per req_id with every user id, also one after a leading ``/u/``, replaced by its keyed digest."""
    in_url = r"^/u/(-?[0-9]+)(?=/|\z)"
    url_key = keyed_digest(F.regexp_extract("url", in_url, 1), secret)
    url = F.when(url_key.isNotNull(), F.concat(F.lit("/u/"), url_key, F.regexp_replace("url", in_url, ""))).otherwise(F.col("url"))
    return requests.dropDuplicates(["req_id"]).select(
        "req_id", "ts", "host", keyed_digest(F.col("user_id").cast("string"), secret).alias("user_key"), url.alias("url"), "status")


def pseudonymous_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log without user ids, for sharing."""
    return pseudonymous(load(spark, data_dir, "access_log", ["req_id", "ts", "host", "user_id", "url", "status"]), "example-secret")


def partition_layout(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Files, rows and bytes of every partition of a stored table, taken from the files that its rows come from."""
    stored = spark.read.parquet(path).select(column, "_metadata.file_path", "_metadata.file_size")
    files = stored.groupBy(column, "file_path").agg(F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("bytes"))
    return files.groupBy(column).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))


def partition_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the access log partitioned by event day and report the layout of the stored table."""
    path = work_dir(spark, "layout")
    access = load(spark, data_dir, "access_log").withColumn("day", F.to_date("ts"))
    spread = F.pmod(F.xxhash64("req_id"), F.lit(8))
    access.repartition("day", spread).write.partitionBy("day").parquet(path)
    return partition_layout(spark, path, "day")


def user_summaries(requests: DataFrame) -> DataFrame:
    """One mergeable summary of the users of every host and day (host, day, users), built from partial ones."""
    known = requests.where("user_id is not null")
    return known.groupBy("host", F.to_date("ts").alias("day")).agg(F.theta_sketch_agg("user_id", USER_SUMMARY_BITS).alias("users"))


def returning_users(summaries: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Users per host and day, with the days before it, and those that were there before, from ``summaries`` alone."""
    later = summaries.select("host", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("day"), "users")
    before = later.groupBy("host", "day").agg(F.theta_union_agg("users", USER_SUMMARY_BITS).alias("before"))
    both = summaries.join(before, ["host", "day"], "left")
    users = F.theta_sketch_estimate("users")
    return both.select("host", "day", users.alias("users"),
                       F.coalesce(F.theta_sketch_estimate(F.theta_union("users", "before", USER_SUMMARY_BITS)), users).alias("users_7d"),
                       F.coalesce(F.theta_sketch_estimate(F.theta_intersection("users", "before")), F.lit(0)).alias("returning"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and returning users per host, by day and over seven days, from stored summaries."""
    path = work_dir(spark, "user-summaries")
    user_summaries(load(spark, data_dir, "access_log", ["ts", "host", "user_id"])).write.parquet(path)
    return returning_users(spark.read.schema("host string, day date, users binary").parquet(path))


PURCHASE_FUNNEL_SQL = f"""
WITH {DELIMITED_SQL},
e AS (SELECT user_id, event, event_time FROM delimited WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT user_id, min(event_time) AS t FROM e WHERE event = 'view' GROUP BY 1),
s2 AS (SELECT e.user_id, min(event_time) AS t FROM e JOIN s1 USING (user_id) WHERE event = 'add_cart' AND event_time > s1.t GROUP BY 1),
s3 AS (SELECT e.user_id, min(event_time) AS t FROM e JOIN s2 USING (user_id) WHERE event = 'checkout' AND event_time > s2.t GROUP BY 1),
s4 AS (SELECT e.user_id, min(event_time) AS t FROM e JOIN s3 USING (user_id) WHERE event = 'pay' AND event_time > s3.t GROUP BY 1),
d AS (SELECT CAST(s1.t AS DATE) AS day, count(*) AS a, count(s2.t) AS b, count(s3.t) AS c, count(s4.t) AS d
      FROM s1 LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) LEFT JOIN s4 USING (user_id) GROUP BY 1)
SELECT day, 1 AS step, 'view' AS event, a AS users FROM d UNION ALL SELECT day, 2, 'add_cart', b FROM d
UNION ALL SELECT day, 3, 'checkout', c FROM d UNION ALL SELECT day, 4, 'pay', d FROM d
"""


def funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Users of ``events`` (user_id, event, event_time) that reach each step later than the one before, by the day of their first step.

    Every event is joined with the one time at which its user reached the step before, and the first later one is found by a minimum
    that is taken in part before rows are shuffled. Spark splits the rows of a very active user in the join.
    """
    days, reached = [], None
    for step in steps:
        own = events.where(F.col("event") == step).select("user_id", "event_time")
        if reached is not None:
            own = own.join(reached, "user_id").where("event_time > at")
        first = F.min("event_time").alias("at")
        reached = own.groupBy("user_id").agg(first, F.to_date(first).alias("day")) if reached is None else own.groupBy("user_id", "day").agg(first)
        reached = staged(reached, "funnel")
        days.append(reached.groupBy("day").agg(F.count(F.lit(1)).alias("users")))
    first, out = days[0].select("day"), None
    for number, (step, users) in enumerate(zip(steps, days), 1):
        rows = first.join(users, "day", "left").select("day", F.lit(number).alias("step"), F.lit(step).alias("event"), F.coalesce("users", F.lit(0)).alias("users"))
        out = rows if out is None else out.union(rows)
    return out


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users get from viewing to paying, step by step, from the events in application logs."""
    raw = load(spark, data_dir, "raw_lines", ["value", "source"]).where(F.col("source").isin("spool", "tail", "syslog"))
    events = raw.select(delimited_fields("value").alias("r")).select("r.user_id", "r.event", "r.event_time")
    return funnel(events.where("user_id is not null and event_time is not null"), ["view", "add_cart", "checkout", "pay"])
