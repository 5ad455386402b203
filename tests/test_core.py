"""Generic operators: rows, keys, ordering, partitioning, user functions, sources and sinks."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from logweave.operators import core, partitioning, udfs
from logweave.sinks import streams as sinks
from logweave.sources import streams as sources
from logweave.sources.tables import load


@pytest.fixture()
def access(spark, sf001):
    return load(spark, sf001, "access_log")


def test_pair_operators_agree(spark, access):
    pairs = access.select(F.coalesce("user_id", F.lit(-99)).alias("k"), F.coalesce("bytes", F.lit(0)).alias("v"))
    plain = {r.k: r.v for r in pairs.groupBy("k").agg(F.sum("v").alias("v")).collect()}
    assert {r.k: r.v for r in core.reduce_by_key(pairs, "k", "v", "sum").collect()} == plain
    assert {r.k: r.v for r in core.fold_by_key(pairs, "k", "v", 0).collect()} == plain
    combined = core.combine_by_key(pairs, "k", {"s": F.sum("v"), "n": F.count("v")},
                                   {"s": F.sum("s"), "n": F.sum("n")}, {"mean": F.col("s") / F.col("n")})
    means = {r.k: r.mean for r in combined.collect()}
    assert all(abs(means[k] * c - plain[k]) < 1e-6 for k, c in
               ((r.k, r["count"]) for r in core.count_by_key(pairs, "k").collect()))
    py = udfs.combine_udaf(pairs, "k", "v", lambda v: v, lambda a, v: a + v, lambda a, b: a + b, "long")
    assert {r.k: r.result for r in py.collect()} == plain
    lists = {r.k: r.v for r in core.group_by_key(pairs, "k", "v").collect()}
    assert {k: sum(v) for k, v in lists.items()} == plain


def test_rows_and_ordering(spark, access):
    assert core.count(access) == access.count()
    assert core.reduce(access, "bytes", "max") == access.agg(F.max("bytes")).first()[0]
    top = core.take_ordered(access.where(F.col("bytes").isNotNull()), 5, F.col("bytes").desc(), "req_id")
    assert [r.bytes for r in top.collect()] == sorted((r.bytes for r in access.where("bytes is not null")
                                                       .select("bytes").collect()), reverse=True)[:5]
    pos = core.with_position(access.select("req_id", "landed_at"), [F.col("landed_at"), F.col("req_id")],
                             F.date_trunc("hour", "landed_at"))
    got = [r.position for r in pos.orderBy("landed_at", "req_id").collect()]
    assert got == list(range(1, len(got) + 1))
    with pytest.raises(core.TooManyRows):
        core.collect(access, 10)
    assert len(core.collect(access.limit(3), 10)) == 3
    assert core.union(access.limit(2), access.limit(3)).count() == 5
    words = core.flat_map(access.limit(50), F.split("url", "/"), "part", keep=["req_id"], position="i")
    assert words.count() == access.limit(50).select(F.sum(F.size(F.split("url", "/")))).first()[0]


def test_samples(spark, access):
    ids = access.select("req_id").distinct()
    a = core.take_sample(ids, 100, seed=7).collect()
    assert len(a) == 100 and a == core.take_sample(ids, 100, seed=7).collect()
    b = core.take_sample(ids, 300, seed=7, with_replacement=True)
    assert b.count() == 300
    assert core.sample(ids, 0.5, by="req_id").count() == core.sample(ids, 0.5, by="req_id").count()


def test_map_partitions_with_arrow(spark, access):
    def double(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pc.multiply(batch.column(1), 2)], ["req_id", "b2"])
    src = access.select("req_id", F.coalesce("bytes", F.lit(0)).alias("b"))
    out = core.map_partitions(src, double, "req_id long, b2 long")
    assert out.agg(F.sum("b2")).first()[0] == 2 * src.agg(F.sum("b")).first()[0]

    def tag(index: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([index] * batch.num_rows, pa.int32())],
                                          ["req_id", "part"])
    by_id = partitioning.custom_partition(src, F.pmod("req_id", F.lit(4)), 4)
    tagged = core.map_partitions_with_index(by_id, tag, "req_id long, part int")
    assert tagged.where(F.pmod("req_id", F.lit(4)) != F.col("part")).count() == 0


def test_partition_counts(spark):
    df = spark.range(0, 1000, numPartitions=4)
    assert partitioning.repartition(df, 8).rdd.getNumPartitions() == 8
    assert partitioning.coalesce(df, 8).rdd.getNumPartitions() == 4
    wide = spark.range(0, 10000, numPartitions=1000)
    narrowed = partitioning.coalesce(wide, 100)
    assert narrowed.rdd.getNumPartitions() == 100
    assert "Exchange" not in narrowed._jdf.queryExecution().executedPlan().toString()
    assert partitioning.coalesce(wide, 1, shuffle=True).rdd.getNumPartitions() == 1
    ranged = partitioning.range_partition(spark.range(0, 1000), ["id"], 5)
    bounds = ranged.select(F.spark_partition_id().alias("p"), "id").groupBy("p").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect()
    assert all(a.hi < b.lo for a, b in zip(bounds, bounds[1:]))


def test_persist_and_checkpoint(spark, access):
    kept = partitioning.persist(access.select("req_id"))
    assert kept.count() == access.count()
    assert "InMemory" in kept._jdf.queryExecution().executedPlan().toString()
    partitioning.unpersist(kept)
    cut = partitioning.checkpoint(access.groupBy("host").count())
    assert cut.count() == access.select("host").distinct().count()


def test_udfs(spark, access):
    import pandas as pd
    out = udfs.map_udf(access.limit(100), lambda s: s.str.len(), "int", "url", "n")
    assert out.where(F.col("n") != F.length("url")).count() == 0
    acc, obs = udfs.counters(access, "c", {"rows": F.count(F.lit(1)), "nulls": F.count(F.when(F.col("user_id").isNull(), 1))})
    acc.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == access.count()
    looked = udfs.broadcast_lookup(access, "method", {"GET": "read", "POST": "write"}, "kind", "other")
    assert looked.where(F.col("kind").isNull()).count() == 0

    class Parts:
        def eval(self, url: str):
            for piece in (url or "").split("/"):
                yield (piece,)
    exploded = udfs.flat_map_udtf(access.limit(20).select("req_id", "url"), Parts, "piece string", F.col("url"))
    assert exploded.count() == access.limit(20).select(F.sum(F.size(F.split(F.coalesce("url", F.lit("")), "/")))).first()[0]
    assert isinstance(pd.__version__, str)


def test_sources_and_sinks(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "spool")
    os.makedirs(folder)
    # Made-up spool files for the test.
    for i in range(3):
        with open(os.path.join(folder, f"f{i}.log"), "w") as fh:
            fh.write(f"line a {i}\nline b {i}\n")
    events = sources.read_lines(spark, folder)
    assert events.count() == 6 and events.where(F.col("headers")["file"].isNull()).count() == 0
    stream = sources.read_spool(spark, folder)
    out = os.path.join(scratch_dir, "out")
    from logweave.streaming.runner import run_available
    run_available(stream.writeStream.format("parquet").option("path", out), os.path.join(scratch_dir, "ck"))
    assert spark.read.parquet(out).count() == 6
    blobs = sources.read_blobs(spark, os.path.join(folder, "*.log"))
    assert blobs.count() == 3
    assert sources.sequence_source(spark, 100).count() == 100
    assert sinks.write_null(load(spark, sf001, "access_log")) == load(spark, sf001, "access_log").count()
    sinks.write_dataset(spark.range(5), "tiny_numbers", os.path.join(scratch_dir, "tiny"))
    assert spark.table("tiny_numbers").count() == 5


def test_tail_source_resumes(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tail")
    os.makedirs(folder)
    path = os.path.join(folder, "app.log")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    from logweave.streaming.runner import run_available
    # Made-up log lines for the test; the last line is unfinished at first.
    with open(path, "w") as fh:
        fh.write("door opened\nhalf")
    run_available(sources.tail_files(spark, os.path.join(folder, "*.log")).writeStream.format("parquet")
                  .option("path", out), ck)
    assert [r.line for r in spark.read.parquet(out).collect()] == ["door opened"]
    with open(path, "a") as fh:
        fh.write(" done\nlamp lit\n")
    run_available(sources.tail_files(spark, os.path.join(folder, "*.log")).writeStream.format("parquet")
                  .option("path", out), ck)
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["door opened", "half done", "lamp lit"]


def test_time_and_event_functions(spark):
    import datetime as dt

    from logweave.functions import events, time
    # Made-up event for the test: a time in epoch milliseconds.
    df = spark.createDataFrame([(1922503512345, {"a": "1"}, bytearray(b"hello \xff"))],
                               "ms long, headers map<string,string>, body binary")
    row = df.select(time.round_time(F.timestamp_millis("ms"), 10, "minute").alias("b"),
                    events.header("headers", "a").alias("a"), events.header("headers", "zz").alias("zz"),
                    events.with_header("headers", "a", F.lit("2")).alias("h2"),
                    events.body_text("body").alias("t")).first()
    assert row.b == dt.datetime(2030, 12, 3, 4, 40)
    assert (row.a, row.zz, row.h2) == ("1", None, {"a": "2"})
    assert row.t == "hello �"


def test_backlog_of_one_file_is_read_in_ranges(spark, scratch_dir):
    from logweave.sources.streams import _TailReader
    from logweave.streaming.runner import run_available
    folder = os.path.join(scratch_dir, "tail")
    os.makedirs(folder)
    # Made-up lines of many lengths, some longer than a range, some empty, and a last one without an end.
    lines = ["x" * (i * 37 % 91) + ("é" if i % 5 == 0 else "") for i in range(400)] + ["", "y" * 700, ""]
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\nnot complete")
    reader = _TailReader(os.path.join(folder, "*.log"), 64)
    assert len(reader.partitions({}, reader.latestOffset())) > 100
    run_available(sources.tail_files(spark, os.path.join(folder, "*.log"), range_bytes=640).writeStream.format("parquet")
                  .option("path", f"{scratch_dir}/out"), f"{scratch_dir}/ck")
    found = sorted(spark.read.parquet(f"{scratch_dir}/out").collect(), key=lambda r: r.offset)
    assert [r.line for r in found] == lines
