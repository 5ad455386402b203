"""Jobs over the web access log: skew analysis, keyed totals, joins, ordering, sampling.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Where a job's
result can be stated in SQL, the SQL beside it is the reference the tests run
on DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators import joins, skew
from logweave.operators.windows import ranged_running
from logweave.sources.tables import load

# Access rows are redelivered as exact copies; jobs that count requests keep one row per id.
REQUEST_ID = "req_id"


def distinct_requests(access: DataFrame, columns: list[str]) -> DataFrame:
    """One row per request id, carrying only ``columns`` through the shuffle."""
    cols = columns if REQUEST_ID in columns else [REQUEST_ID, *columns]
    return access.select(*cols).dropDuplicates([REQUEST_ID])


def _access(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, data_dir, "access_log", columns)


# --- skew -------------------------------------------------------------------

HOT_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM access_log GROUP BY user_id)
ORDER BY n DESC, user_id ASC NULLS FIRST LIMIT 10
"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent user keys over every landed row (null is a key)."""
    return skew.hot_keys(_access(spark, data_dir, ["user_id"]), "user_id", n=10)


def hot_keys_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot user keys estimated from a repeatable 10% Bernoulli sample of rows.

    Each physical row (file name, row index in the file) is sampled by a
    seeded hash, so repeated copies of a row are sampled independently and
    the sample is the same whatever the partitioning.
    """
    rows = _access(spark, data_dir).select(
        "user_id", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return skew.hot_keys_estimated(rows, "user_id", n=10, fraction=0.1, seed=42, row_id=["_file", "_row"])


SKEW_REPORT_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM access_log GROUP BY user_id),
m AS (SELECT median(n) AS med FROM c WHERE user_id IS NOT NULL)
SELECT user_id, n, n / med AS ratio,
       CASE WHEN user_id IS NULL THEN 'null' WHEN user_id <= 0 THEN 'junk' ELSE 'valid' END AS label
FROM c, m WHERE n / med >= 100
"""


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keys at least 100 times the median key count, labelled null, junk or valid."""
    return skew.skew_report(_access(spark, data_dir, ["user_id"]), "user_id", threshold=100.0,
                            is_junk=lambda c: c <= 0)


USER_TOTALS_SQL = """
SELECT user_id, count(*) AS requests, sum(bytes) AS total_bytes, avg(latency_ms) AS mean_latency,
       count(DISTINCT host) AS hosts
FROM (SELECT DISTINCT ON (req_id) * FROM access_log) GROUP BY user_id
"""

_TOTALS_COLUMNS = ["user_id", "bytes", "latency_ms", "host"]


def salted_user_totals(spark: SparkSession, data_dir: str, salts: int = 32) -> DataFrame:
    """Per-user totals aggregated first by (user, salt) and then by user."""
    reqs = distinct_requests(_access(spark, data_dir), _TOTALS_COLUMNS)
    return skew.salted_request_totals(reqs, "user_id", salts=salts)


def isolated_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals with the ten hottest users aggregated apart and unioned back."""
    access = _access(spark, data_dir)
    hot = skew.hot_key_values(access, "user_id", n=10)
    reqs = distinct_requests(access, _TOTALS_COLUMNS)
    return skew.isolated_request_totals(reqs, "user_id", hot)


DROP_INVALID_KEYS_SQL = "SELECT req_id, user_id FROM access_log WHERE user_id IS NOT NULL AND user_id > 0"


def drop_invalid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows without null, junk (-1) or test (0) user keys."""
    access = _access(spark, data_dir, ["req_id", "user_id"])
    return access.where(F.col("user_id").isNotNull() & (F.col("user_id") > 0))


# --- keyed totals -----------------------------------------------------------

STATUS_COUNTS_SQL = "SELECT status, count(DISTINCT req_id) AS requests FROM access_log GROUP BY status"


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per response status (null status is a group)."""
    reqs = distinct_requests(_access(spark, data_dir), ["status"])
    return reqs.groupBy("status").agg(F.count(REQUEST_ID).alias("requests"))


HOST_BYTES_SQL = """
SELECT host, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (req_id) * FROM access_log) GROUP BY host
"""


def host_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response bytes per host folded from zero, so a host with no sizes totals 0."""
    reqs = distinct_requests(_access(spark, data_dir), ["host", "bytes"])
    return reqs.groupBy("host").agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


HOST_LATENCY_MEAN_SQL = """
SELECT host, upper(method) AS method, count(latency_ms) AS n, avg(latency_ms) AS mean_latency
FROM (SELECT DISTINCT ON (req_id) * FROM access_log) GROUP BY host, upper(method)
"""


def host_latency_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per host and upper-cased method, merged from partial sums and counts."""
    reqs = distinct_requests(_access(spark, data_dir), ["host", "method", "latency_ms"])
    partial = reqs.groupBy("host", F.upper("method").alias("method")).agg(
        F.sum("latency_ms").alias("_s"), F.count("latency_ms").alias("n"))
    return partial.select("host", "method", "n",
                          F.when(F.col("n") > 0, F.col("_s") / F.col("n")).alias("mean_latency"))


USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT req_id) AS requests
FROM access_log WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last request time and distinct requests per non-null user."""
    access = _access(spark, data_dir, ["req_id", "user_id", "ts"]).where(F.col("user_id").isNotNull())
    reqs = access.dropDuplicates([REQUEST_ID])
    return reqs.groupBy("user_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                       F.count(REQUEST_ID).alias("requests"))


USER_REQUEST_LISTS_SQL = """
SELECT user_id, list_sort(list(DISTINCT req_id)) AS req_ids
FROM access_log WHERE user_id IS NOT NULL GROUP BY user_id
"""


def user_request_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's distinct request ids as one ascending list."""
    access = _access(spark, data_dir, ["user_id", "req_id"]).where(F.col("user_id").isNotNull())
    pairs = access.distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list(REQUEST_ID)).alias("req_ids"))


DISTINCT_USER_AGENTS_SQL = """
SELECT user_agent, count(DISTINCT req_id) AS requests FROM access_log GROUP BY user_agent
"""


def distinct_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user-agent strings, compared exactly, with their request counts."""
    reqs = distinct_requests(_access(spark, data_dir), ["user_agent"])
    return reqs.groupBy("user_agent").agg(F.count(REQUEST_ID).alias("requests"))


GLOBAL_TOTALS_SQL = """
SELECT count(*) AS requests, sum(bytes) AS total_bytes, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(latency_ms) AS mean_latency
FROM (SELECT DISTINCT ON (req_id) * FROM access_log)
"""


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of distinct requests: count, bytes, time range, mean latency."""
    reqs = distinct_requests(_access(spark, data_dir), ["bytes", "ts", "latency_ms"])
    return reqs.agg(F.count(REQUEST_ID).alias("requests"), F.sum("bytes").alias("total_bytes"),
                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                    F.avg("latency_ms").alias("mean_latency"))


# --- joins ------------------------------------------------------------------

SKEW_JOIN_PROFILES_SQL = """
SELECT a.req_id, a.user_id, p.country, p.tier FROM access_log a JOIN user_profiles p ON a.user_id = p.user_id
"""


def skew_join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access row joined to its profile, hot users joined by broadcast."""
    access = _access(spark, data_dir, ["req_id", "user_id"])
    profiles = load(spark, data_dir, "user_profiles", ["user_id", "country", "tier"])
    hot = skew.hot_key_values(access, "user_id", n=10)
    return skew.skew_join(access, profiles, "user_id", hot).select("req_id", "user_id", "country", "tier")


PROFILE_LEFT_JOIN_SQL = """
SELECT a.req_id, a.user_id, p.name, p.country, p.tier
FROM (SELECT DISTINCT ON (req_id) req_id, user_id FROM access_log) a
LEFT JOIN user_profiles p ON a.user_id = p.user_id
"""


def profile_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request with its user's profile attributes, null when there is none.

    A profile table small enough is sent to every task; a larger one is
    joined with the hottest users' profiles broadcast and the rest shuffled,
    so no task receives all requests of a hot user.
    """
    reqs = distinct_requests(_access(spark, data_dir), ["user_id"])
    profiles = load(spark, data_dir, "user_profiles", ["user_id", "name", "country", "tier"])
    if joins.fits_broadcast(profiles):
        joined = reqs.join(F.broadcast(profiles), "user_id", "left")
    else:
        joined = skew.skew_join(reqs, profiles, "user_id", skew.hot_key_values(reqs, "user_id", 10), "left")
    return joined.select("req_id", "user_id", "name", "country", "tier")


USER_COGROUP_SQL = """
WITH a AS (SELECT user_id, list_sort(list(DISTINCT req_id)) AS req_ids FROM access_log
           WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT user_id, list_sort(list(request_id)) AS request_ids FROM sale_requests
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(a.user_id, s.user_id) AS user_id,
       coalesce(a.req_ids, CAST([] AS BIGINT[])) AS req_ids,
       coalesce(s.request_ids, CAST([] AS BIGINT[])) AS request_ids
FROM a FULL JOIN s ON a.user_id = s.user_id
"""


def user_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, web request ids and flash-sale request ids side by side."""
    access = _access(spark, data_dir, ["user_id", "req_id"]).distinct()
    sales = load(spark, data_dir, "sale_requests", ["user_id", "request_id"])
    return joins.cogroup_ids(access, sales, "user_id", "req_id", "request_id", "req_ids", "request_ids")


UNKNOWN_USERS_SQL = """
SELECT a.user_id, count(DISTINCT a.req_id) AS requests FROM access_log a
WHERE a.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = a.user_id)
GROUP BY a.user_id
"""


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids seen in the access log with no profile, and their distinct requests."""
    access = _access(spark, data_dir, ["user_id", "req_id"]).where(F.col("user_id").isNotNull())
    per_user = access.groupBy("user_id").agg(F.count_distinct(REQUEST_ID).alias("requests"))
    profiles = load(spark, data_dir, "user_profiles", ["user_id"])
    return joins.exclude_seen(per_user, profiles, "user_id")


# --- ordering, windows, sampling -------------------------------------------

RUNNING_USER_BYTES_SQL = """
SELECT user_id, req_id,
       row_number() OVER w AS seq_no,
       CAST(coalesce(sum(coalesce(bytes, 0)) OVER w, 0) AS BIGINT) AS running_bytes
FROM (SELECT DISTINCT ON (req_id) * FROM access_log WHERE user_id IS NOT NULL)
WINDOW w AS (PARTITION BY user_id ORDER BY ts, req_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_user_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's requests numbered in time order with a running byte total.

    Numbered in ranges of user and time cut from the data, then shifted by the
    totals of the user's earlier ranges, so a hot user is not one task.
    """
    reqs = distinct_requests(_access(spark, data_dir), ["user_id", "ts", "bytes"]) \
        .where(F.col("user_id").isNotNull())
    out = ranged_running(reqs, ["user_id"], ["ts", REQUEST_ID], "seq_no", {"running_bytes": "bytes"})
    return out.select("user_id", "req_id", "seq_no", "running_bytes")


TOP_RESPONSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, req_id) AS INTEGER) AS rank, req_id, host, url, bytes
FROM (SELECT DISTINCT ON (req_id) * FROM access_log WHERE bytes IS NOT NULL)
ORDER BY bytes DESC, req_id LIMIT 100
"""


def top_responses(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest distinct responses by size, ranked; ties broken by request id."""
    reqs = distinct_requests(_access(spark, data_dir), ["host", "url", "bytes"]) \
        .where(F.col("bytes").isNotNull())
    order = [F.col("bytes").desc(), F.col(REQUEST_ID).asc()]
    top = reqs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      REQUEST_ID, "host", "url", "bytes")


SAMPLE_FRACTION_SQL = None  # the sample is random by design; tested against its bounds


def hash_sample(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose id hashes below ``fraction``: repeatable, decided by seed and id only."""
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of distinct requests (seed 42).

    The decision depends on the id alone, so it is made before the distinct
    and only sampled ids are shuffled.
    """
    access = _access(spark, data_dir, [REQUEST_ID])
    return hash_sample(access, REQUEST_ID, 0.1, 42).distinct()


def profile_join_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows joined to profiles with a shuffled hash join (profiles hashed per partition)."""
    access = _access(spark, data_dir, ["req_id", "user_id"])
    profiles = load(spark, data_dir, "user_profiles", ["user_id", "country", "tier"])
    return joins.shuffle_hash_join(access, profiles, "user_id").select("req_id", "user_id", "country", "tier")


def profile_join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows joined to profiles with a sort-merge join (both sides shuffled and sorted)."""
    access = _access(spark, data_dir, ["req_id", "user_id"])
    profiles = load(spark, data_dir, "user_profiles", ["user_id", "country", "tier"])
    return joins.sort_merge_join(access, profiles, "user_id").select("req_id", "user_id", "country", "tier")
