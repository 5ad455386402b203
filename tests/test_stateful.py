"""Stateful streams against their batch forms, fed in several ordered micro-batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logweave.plans import sales
from logweave.schemas import SALE_REQUESTS
from logweave.sources.tables import load
from logweave.streaming.admission import Admission
from logweave.streaming.silences import Silences


def _land(spark, df, order_col, parts, folder):
    """Test-built landing folder: rows split into ordered files, one per part."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) < edges[i + 1])
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_admission_stream_equals_batch(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "requests")
    _land(spark, load(spark, sf001, "sale_requests"), "ts", 3, landing)
    stream = spark.readStream.schema(SALE_REQUESTS).option("maxFilesPerTrigger", 1).parquet(landing)
    admission = Admission(load(spark, sf001, "sale_stock"), os.path.join(scratch_dir, "admission"))
    admission.run(stream)
    got = {r.request_id: r.reason for r in admission.decisions().collect()}
    want = {r.request_id: r.reason for r in sales.flash_sale_admission(spark, sf001).collect()}
    assert got == want


def test_late_request_shortens_a_silence(spark, scratch_dir):
    """Requests at hours 0 and 30, then one from hour 29.5 in the next batch, then one that makes the silence final."""
    at = lambda hours: dt.datetime(2025, 3, 4) + dt.timedelta(hours=hours)
    silences = Silences(spark, os.path.join(scratch_dir, "silences"))
    for hours in ([0, 30], [29.5], [32, 32]):
        rows = [(i, at(h), 5) for i, h in enumerate(hours)]
        spark.createDataFrame(rows, "req_id long, ts timestamp, user_id long").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        silences.run(spark.readStream.schema("req_id long, ts timestamp, user_id long").parquet(f"{scratch_dir}/landing"))
    assert [(r.silent_from, r.silent_until, r.gap_seconds) for r in silences.final().collect()] == [(at(0), at(29.5), int(29.5 * 3600))]
    assert silences.open().count() == 0
