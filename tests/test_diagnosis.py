"""The search for causes in logs, against reference SQL and with one user or file that holds most rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators import changelog, history
from logweave.plans import traffic
from tests.oracle import duck


def test_state_at_any_point_is_one_filter_of_the_history(spark, sf001):
    snap, cmds = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("kv_snapshot", "kv_commands"))
    held = history.value_history(snap, cmds).persist()
    low, high = cmds.where(F.col("seq") > changelog.last_applied_seq(snap)).agg(F.min("seq"), F.max("seq")).first()
    for seq in (low, (low + high) // 2, high):
        assert sorted(history.state_at(held, seq).collect(), key=str) == sorted(changelog.replay(snap, cmds, through_seq=seq).collect(), key=str)


def test_distinct_users_are_within_the_allowed_error(spark, sf001):
    exact = duck(sf001).sql("""
        WITH u AS (SELECT DISTINCT host, CAST(ts AS DATE) AS day, user_id FROM access_log WHERE user_id IS NOT NULL),
        d AS (SELECT DISTINCT host, day FROM u)
        SELECT d.host, d.day, count(DISTINCT u.user_id) FILTER (WHERE u.day = d.day), count(DISTINCT u.user_id),
               count(DISTINCT o.user_id) FROM d JOIN u ON u.host = d.host AND u.day BETWEEN d.day - 6 AND d.day
        LEFT JOIN u o ON o.host = d.host AND o.day = d.day AND o.user_id = u.user_id AND u.day < d.day GROUP BY 1, 2""").fetchall()
    found = {(r.host, r.day): r for r in traffic.unique_visitors(spark, sf001).collect()}
    assert len(found) == len(exact)
    for host, day, users, week, returning in exact:
        r = found[host, day]
        assert abs(r.users - users) <= max(1, 0.05 * users)
        assert abs(r.users_7d - week) <= max(1, 0.05 * week) and abs(r.returning - returning) <= max(1, 0.05 * week)


def test_merged_user_summaries_stay_close_for_many_users(spark):
    days = spark.range(400_000).selectExpr("'h' as host", "timestamp'2025-03-04' + make_dt_interval(id % 2) as ts", "id div 3 as user_id")
    found = {str(r.day): r for r in traffic.returning_users(traffic.user_summaries(days.union(days.limit(1000)))).collect()}
    truth = days.groupBy("user_id").agg(F.count_distinct(F.to_date("ts")).alias("n")).agg(F.count(F.lit(1)), F.count(F.when(F.col("n") == 2, 1))).first()
    second = found["2025-03-05"]
    assert abs(second.users_7d / truth[0] - 1) < 0.05 and abs(second.returning - truth[1]) < 0.05 * truth[0]


def test_infinite_latency_has_a_percentile(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/access_log.parquet").limit(20).withColumn("latency_ms", F.lit(float("inf"))).withColumn("host", F.lit("h"))
    log.write.parquet(f"{scratch_dir}/access_log.parquet")
    assert all(r.p50 == r.p99 == float("inf") for r in traffic.latency_percentiles(spark, scratch_dir).collect())
