"""Traffic reports, landings loaded in turn and topic replay."""

import hashlib
import hmac
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.plans import topics, traffic
from logweave.sources.tables import load
from tests.oracle import assert_same, duck

SECRET = b"example-secret"


@pytest.mark.parametrize("job, sql", [
    (topics.topic_replay, topics.TOPIC_REPLAY_SQL),
    (traffic.user_sessions, traffic.USER_SESSIONS_SQL)])
def test_same_as_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_percentiles_are_within_one_percent(spark, sf001):
    values = defaultdict(list)
    for r in load(spark, sf001, "access_log").dropDuplicates(["req_id"]).select("host", F.to_date("ts").alias("day"), "latency_ms").collect():
        if r.latency_ms is not None and r.latency_ms >= 0:
            values[r.host, r.day].append(r.latency_ms)
    found = {(r.host, r.day): r for r in traffic.latency_percentiles(spark, sf001).collect()}
    assert found.keys() == values.keys()
    for key, held in values.items():
        held.sort()
        assert found[key].requests == len(held)
        for p in (50, 95, 99):
            exact = held[math.ceil(p * len(held) / 100) - 1]
            assert abs(found[key][f"p{p}"] - exact) <= 0.01 * exact


def test_ids_are_replaced_everywhere(spark):
    # Made-up requests for the test.
    rows = [(1, 7, "/u/7/cart"), (1, 7, "/u/7/cart"), (2, -1, "/u/-1"), (3, None, "/u/7x"), (4, 5, "/a/u/5 "), (5, 5, None)]
    requests = spark.createDataFrame(rows, "req_id long, user_id long, url string").selectExpr(
        "req_id", "current_timestamp() as ts", "'h' as host", "user_id", "url", "200 as status")
    key = lambda i: hmac.new(SECRET, str(i).encode(), hashlib.sha256).hexdigest()
    found = {r.req_id: (r.user_key, r.url) for r in traffic.pseudonymous(requests, SECRET.decode()).collect()}
    assert found == {1: (key(7), f"/u/{key(7)}/cart"), 2: (key(-1), f"/u/{key(-1)}"), 3: (None, "/u/7x"), 4: (key(5), "/a/u/5 "), 5: (key(5), None)}


def test_layout_counts_every_row(spark, sf001):
    want = {r.day: r["count"] for r in load(spark, sf001, "access_log").groupBy(F.to_date("ts").alias("day")).count().collect()}
    found = traffic.partition_layout_report(spark, sf001).collect()
    assert {r.day: r["rows"] for r in found} == want and all(r.files >= 1 and r.bytes > 0 for r in found)
