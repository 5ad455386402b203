"""Flash-sale jobs: item joins, ordering, sampling, hot-item isolation, admission and stock,
plus table maintenance on the item and profile tables and cross-table constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators import admission, joins, skew, tables
from logweave.operators.windows import ranged_running
from logweave.session import work_dir
from logweave.sources.tables import load


def _requests(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, data_dir, "sale_requests", columns)


BROADCAST_STOCK_JOIN_SQL = """
SELECT r.request_id, r.item_id, s.title, s.stock, s.opens_at, s.closes_at
FROM sale_requests r JOIN sale_stock s ON r.item_id = s.item_id
"""


def broadcast_stock_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item details attached to every request, the item table sent to every task."""
    reqs = _requests(spark, data_dir, ["request_id", "item_id"])
    items = load(spark, data_dir, "sale_stock", ["item_id", "title", "stock", "opens_at", "closes_at"])
    return joins.broadcast_join(reqs, items, "item_id").select(
        "request_id", "item_id", "title", "stock", "opens_at", "closes_at")


REQUEST_ORDER_SQL = """
SELECT request_id, row_number() OVER (ORDER BY ts, request_id) AS position FROM sale_requests
"""


def request_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global (ts, request_id) position of every request, written in that order and read back.

    Rows are numbered in ranges cut from the data and shifted by the counts of
    earlier ranges, so no single task sorts everything however bursty the sale is;
    the write is range-partitioned by position so files in name order hold the
    global order.
    """
    reqs = _requests(spark, data_dir, ["request_id", "ts"])
    numbered = ranged_running(reqs, [], ["ts", "request_id"])
    out = work_dir(spark, "request_order")
    numbered.select("request_id", "position").repartitionByRange("position") \
        .sortWithinPartitions("position").write.parquet(out)
    return spark.read.parquet(out)


def take_sample(spark: SparkSession, data_dir: str, num: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(num, rows)`` distinct requests, repeatable for the seed.

    Every request gets a seeded hash; the ``num`` smallest are taken with a
    per-partition top-k, so each request is equally likely and reruns agree.
    """
    reqs = _requests(spark, data_dir, ["request_id"])
    h = F.xxhash64(F.lit(seed), F.col("request_id"))
    return reqs.orderBy(h, F.col("request_id")).limit(num)


HOT_ITEM_REQUESTS_SQL = """
SELECT item_id, count(*) AS requests, count(DISTINCT user_id) AS users, CAST(sum(qty) AS BIGINT) AS qty,
       min(ts) AS first_ts
FROM sale_requests GROUP BY item_id
"""


def hot_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item request totals with the busiest item aggregated apart and unioned back."""
    reqs = _requests(spark, data_dir, ["item_id", "user_id", "qty", "ts"])
    hot = skew.hot_key_values(reqs, "item_id", n=1)
    aggs = [F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"),
            F.sum("qty").cast("long").alias("qty"), F.min("ts").alias("first_ts")]
    return skew.isolated_aggregate(reqs, "item_id", hot, aggs)


CONSTRAINT_CHECK_SQL = """
SELECT 'repeated_req_id' AS rule, CAST(req_id AS VARCHAR) AS key, count(*) AS n FROM access_log
  GROUP BY req_id HAVING count(*) > 1
UNION ALL
SELECT 'unknown_user', CAST(a.user_id AS VARCHAR), count(*) FROM access_log a
  WHERE a.user_id > 0 AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = a.user_id)
  GROUP BY a.user_id
UNION ALL
SELECT 'bad_user_id', CAST(user_id AS VARCHAR), count(*) FROM access_log WHERE user_id <= 0 GROUP BY user_id
UNION ALL
SELECT 'unknown_item', CAST(r.item_id AS VARCHAR), count(*) FROM sale_requests r
  WHERE NOT EXISTS (SELECT 1 FROM sale_stock s WHERE s.item_id = r.item_id) GROUP BY r.item_id
UNION ALL
SELECT 'missing_user', CAST(request_id AS VARCHAR), 1 FROM sale_requests WHERE user_id IS NULL
UNION ALL
SELECT 'bad_qty', CAST(request_id AS VARCHAR), 1 FROM sale_requests WHERE qty IS NULL OR qty < 1
"""


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking key, null and cross-table rules across access, sale and profile tables."""
    access = load(spark, data_dir, "access_log", ["req_id", "user_id"])
    profiles = load(spark, data_dir, "user_profiles", ["user_id"])
    reqs = _requests(spark, data_dir, ["request_id", "item_id", "user_id", "qty"])
    items = load(spark, data_dir, "sale_stock", ["item_id"])

    def rule(name: str, df: DataFrame, key: str, n) -> DataFrame:
        return df.select(F.lit(name).alias("rule"), F.col(key).cast("string").alias("key"),
                         F.lit(n).cast("long").alias("n") if isinstance(n, int) else n.cast("long").alias("n"))

    repeated = access.groupBy("req_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    users = access.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_user = joins.exclude_seen(users.where(F.col("user_id") > 0), profiles, "user_id")
    bad_user = users.where(F.col("user_id") <= 0)
    per_item = reqs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    unknown_item = joins.exclude_seen(per_item, items, "item_id")
    missing_user = reqs.where(F.col("user_id").isNull())
    bad_qty = reqs.where(F.col("qty").isNull() | (F.col("qty") < 1))
    parts = [
        rule("repeated_req_id", repeated, "req_id", F.col("n")),
        rule("unknown_user", unknown_user, "user_id", F.col("n")),
        rule("bad_user_id", bad_user, "user_id", F.col("n")),
        rule("unknown_item", unknown_item, "item_id", F.col("n")),
        rule("missing_user", missing_user, "request_id", 1),
        rule("bad_qty", bad_qty, "request_id", 1),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flash_sale_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit requests first come, first served per item within window, stock and user limit.

    All requests of an item may be one user's, or all requests one item's: decisions are made in parallel steps.
    """
    return admission.admit(load(spark, data_dir, "sale_requests"), load(spark, data_dir, "sale_stock"))


def stock_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining stock after each admitted purchase, in (ts, request_id) order per item."""
    reqs = _requests(spark, data_dir, ["request_id", "item_id", "user_id", "qty", "ts"])
    items = load(spark, data_dir, "sale_stock")
    admitted = admission.admit(reqs, items).where("admitted").select("request_id")
    rows = joins.broadcast_join(reqs.join(admitted, "request_id", "left_semi"),
                                items.select("item_id", "stock"), "item_id")
    run = ranged_running(rows, ["item_id"], ["ts", "request_id"], "_n", {"_taken": "qty"})
    return run.select("request_id", "item_id", "ts", "qty",
                      (F.col("stock") - F.col("_taken")).cast("long").alias("remaining"))


TABLE_MUTATION_SQL = """
WITH t1 AS (
  SELECT item_id, title, stock, per_user_limit, opens_at, closes_at FROM sale_stock
  UNION ALL SELECT 999999999, 'placeholder', NULL, NULL, NULL, NULL),
t2 AS (
  SELECT item_id, title, CASE WHEN per_user_limit = 1 THEN stock + 10 ELSE stock END AS stock,
         per_user_limit, opens_at, closes_at FROM t1)
SELECT * FROM t2 WHERE NOT coalesce(stock = 0, false)
"""


def table_mutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update and delete on the item table, each written as a new table version."""
    table = tables.VersionedTable(spark, work_dir(spark, "sale_stock"))
    table.write(load(spark, data_dir, "sale_stock"), sort_by=["item_id"])
    placeholder = spark.createDataFrame([(999999999, "placeholder")], "item_id long, title string")
    table.write(tables.insert_rows(table.read(), placeholder), sort_by=["item_id"])
    cur = table.read()
    table.write(tables.update_rows(cur, {"stock": F.col("stock") + 10}, F.col("per_user_limit") == 1),
                sort_by=["item_id"])
    table.write(tables.delete_rows(table.read(), F.col("stock") == 0), sort_by=["item_id"])
    return table.read()


TABLE_SCHEMA_CHANGE_SQL = """
SELECT user_id, name, country, signup_at,
       CASE WHEN tier IS NULL THEN NULL ELSE struct_pack(name := tier) END AS tier,
       NULL::VARCHAR AS email
FROM user_profiles
"""


def table_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``email`` column (metadata only), then turn ``tier`` into ``struct<name>`` (rewrite)."""
    table = tables.VersionedTable(spark, work_dir(spark, "user_profiles"))
    table.write(load(spark, data_dir, "user_profiles"),
                sort_by=["user_id"])
    table.add_columns([T.StructField("email", T.StringType())])
    cur = table.read()
    tier = F.when(F.col("tier").isNotNull(), F.struct(F.col("tier").alias("name")))
    table.write(cur.withColumn("tier", tier).select("user_id", "name", "country", "signup_at", "tier", "email"),
                sort_by=["user_id"])
    return table.read()
