"""Topic-table jobs against reference SQL, plus offset and consumption laws."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.operators import topics as ops
from logweave.plans import orders, topics
from logweave.schemas import CONSUMER_COMMITS, TOPIC_RECORDS
from logweave.sources.tables import load
from logweave.streaming.drain import CappedDrain, cut_backlog
from tests.oracle import assert_same, duck

CASES = [
    ("topic_publish", topics.topic_publish, topics.TOPIC_PUBLISH_SQL),
    ("topic_consume", topics.topic_consume, topics.TOPIC_CONSUME_SQL),
    ("consumer_lag", topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    ("delivery_audit", topics.delivery_audit, topics.DELIVERY_AUDIT_SQL),
    ("message_dedup", topics.message_dedup, topics.MESSAGE_DEDUP_SQL),
    ("retention_cleanup", topics.retention_cleanup, topics.RETENTION_CLEANUP_SQL),
    ("offset_seek", topics.offset_seek, topics.OFFSET_SEEK_SQL),
    ("topic_log_search", topics.topic_log_search, topics.TOPIC_LOG_SEARCH_SQL),
    ("consumer_group_stream", topics.consumer_group_stream, topics.CONSUMER_GROUP_STREAM_SQL),
    ("reprocessed_records", topics.reprocessed_records, topics.REPROCESSED_RECORDS_SQL),
    ("order_revenue", orders.order_revenue, orders.ORDER_REVENUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_publish_continues_offsets_across_appends(spark, sf001, scratch_dir):
    access = load(spark, sf001, "access_log")
    cut = access.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    path = f"{scratch_dir}/topic"
    topics.publish_access(spark, access.where(F.col("landed_at") < cut), path)
    topics.publish_access(spark, access.where(F.col("landed_at") >= cut), path)
    table = spark.read.parquet(path)
    per_part = table.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("lo"),
                                              F.max("offset").alias("hi"),
                                              F.count_distinct("offset").alias("d")).collect()
    for r in per_part:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
    assert table.count() == access.count()


def test_seek_reads_only_one_partition(spark, sf001):
    df = topics.offset_seek(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "partition" in plan
    assert df.count() == 21


def test_consume_once_per_group(spark, sf001):
    out = topics.topic_consume(spark, sf001)
    assert out.count() == out.select("group_id", "topic", "partition", "offset").distinct().count()


def test_message_id_rejects_truncated_json(spark):
    # Made-up payloads for the test: a valid object, a truncated one, an array and a number id.
    rows = [('{"msg_id": "a"}',), ('{"msg_id": "b", "x": ',), ('[1]',), ('{"msg_id": 5}',)]
    df = spark.createDataFrame(rows, "v string").select(ops.message_id("v").alias("m"))
    assert [r.m for r in df.collect()] == ["a", None, None, None]


def test_consumer_group_restart_delivers_nothing_twice(spark, sf001, scratch_dir):
    out = topics.consume_group(spark, sf001, "billing", scratch_dir)
    first = spark.read.parquet(out).count()
    topics.consume_group(spark, sf001, "billing", scratch_dir)
    again = spark.read.parquet(out)
    assert again.count() == first
    assert again.select("topic", "partition", "offset").distinct().count() == first
    commits = spark.read.parquet(f"{scratch_dir}/billing/commits")
    assert commits.count() > 0


@pytest.mark.parametrize("cap, count", [(1, 12), (7, 40), (10_000, 40)])
def test_capped_drain_resumes_and_takes_what_is_new(spark, scratch_dir, cap, count):
    rows = [("t", p, o, None, bytearray(b"v"), dt.datetime(2025, 3, 4)) for p in range(3) for o in range(count // (p + 1))]
    early = [r for r in rows if r[2] < count // 4]
    for part in (early, early, rows):
        drain = CappedDrain(spark.createDataFrame(part, TOPIC_RECORDS), f"{scratch_dir}/drain", cap)
        drain.run()
        stored = drain.stored().collect()
        assert sorted((r.topic, r.partition, r.offset) for r in stored) == sorted(r[:3] for r in part)
    assert max(Counter(r.batch for r in stored).values()) <= cap
    for p in range(3):
        batches = [r.batch for r in sorted(stored, key=lambda r: r.offset) if r.partition == p]
        assert batches == sorted(batches)


def test_drain_goes_on_after_a_failed_batch(spark, scratch_dir, monkeypatch):
    rows = [("t", 0, o, None, bytearray(b"v"), dt.datetime(2025, 3, 4)) for o in range(30)]
    records = spark.createDataFrame(rows, TOPIC_RECORDS)
    from logweave.streaming import drain as module
    real, calls = module.write_batch, []

    def failing(*args):
        real(*args)
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped after the write")

    monkeypatch.setattr(module, "write_batch", failing)
    with pytest.raises(Exception, match="stopped after the write"):
        CappedDrain(records, f"{scratch_dir}/drain", 7).run()
    drain = CappedDrain(records, f"{scratch_dir}/drain", 7)
    drain.run()
    assert sorted(r.offset for r in drain.stored().collect()) == list(range(30))


def test_pieces_of_a_backlog():
    parts = [("a", 0, 5, 8), ("a", 1, 0, 10), ("b", 0, 2, 3)]
    assert [cut_backlog(parts, i, 6) for i in range(3)] == [[("a", 0, 5, 8), ("a", 1, 0, 3)], [("a", 1, 3, 9)], [("a", 1, 9, 10), ("b", 0, 2, 3)]]


def test_group_that_has_read_everything(spark, sf0001, scratch_dir):
    """One group is at the end of all its partitions, the other has never committed but on one of them."""
    records = load(spark, sf0001, "topic_records")
    records.write.parquet(f"{scratch_dir}/topic_records.parquet")
    ends = ops.end_offsets(records).collect()
    at = dt.datetime(2025, 3, 9)
    commits = [("done", r.topic, r.partition, r.end_offset, at) for r in ends] + [("new", ends[0].topic, ends[0].partition, 0, at)]
    spark.createDataFrame(commits, CONSUMER_COMMITS).write.parquet(f"{scratch_dir}/consumer_commits.parquet")
    assert {r.group_id for r in topics.topic_consume(spark, scratch_dir).select("group_id").distinct().collect()} == {"new"}
    progress = topics.consumer_group_stream(spark, scratch_dir).collect()
    assert all(r.delivered == 0 and r.next_offset == r.start_offset for r in progress if r.group_id == "done")
    assert sum(r.delivered for r in progress) == records.where(F.col("topic") == ends[0].topic).count()


def test_topic_without_log_messages(spark, scratch_dir):
    spark.createDataFrame([], TOPIC_RECORDS).write.parquet(f"{scratch_dir}/topic_records.parquet")
    assert topics.topic_log_search(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_orders_do_not_depend_on_batches(spark, scratch_dir, batches):
    """The earliest copy of an order, which has another amount, arrives last. Orders and faults are made up for the test."""
    t0 = dt.datetime(2025, 3, 4, tzinfo=dt.timezone.utc)
    good = {"msg_id": "m1", "user_id": 1, "item_id": 2, "amount": 2.5, "currency": "eur", "sent_at": "2025-03-04T23:59:59.999Z"}
    bad = [{**good, "user_id": "1"}, {**good, "amount": "2.5"}, {**good, "sent_at": "yesterday"}, [good], {k: v for k, v in good.items() if k != "currency"}]
    texts = [json.dumps({**good, "amount": a}) for a in (9, 8, 7.25, 1.1)] + [json.dumps({**good, "msg_id": "m2"}), json.dumps(good)[:-5], *map(json.dumps, bad)]
    rows = [("orders", 0, i, None, bytearray(t.encode()), t0 + dt.timedelta(minutes=60 - i)) for i, t in enumerate(texts)]
    for part in range(batches):
        spark.createDataFrame(rows[part::batches], TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/records")
    stream = spark.readStream.schema(TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/records")
    name = f"orders_in_{batches}"
    table = orders.OrderTable(spark, f"{scratch_dir}/table", name)
    table.ingest(stream)
    table.ingest(stream)
    assert {(r.msg_id, float(r.amount)) for r in spark.table(name).collect()} == {("m1", 1.1), ("m2", 2.5)}
    assert table.rejects().count() == len(bad) + 1
    profiles = spark.createDataFrame([(1, "de")], "user_id long, country string")
    assert [(str(r.day), r.country, r.currency, r.orders, float(r.revenue)) for r in orders.revenue(spark.table(name), profiles).collect()] == [
        ("2025-03-04", "DE", "EUR", 2, 3.6)]
