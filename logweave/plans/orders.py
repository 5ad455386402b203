"""Orders that arrive as topic messages, kept as a typed table and totalled."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json import parse_json_text
from logweave.session import work_dir
from logweave.sources.tables import load, stream_table
from logweave.streaming.buckets import BucketedTable, one_per_key
from logweave.streaming.runner import batch_name, read_output, run_available, run_tag, write_batch

ORDER_COLUMNS = ("msg_id string, user_id long, item_id long, amount decimal(28,2), currency string, sent_at timestamp, "
                 "stored_at timestamp, partition int, offset long")
REJECT_COLUMNS = "partition int, offset long, value binary, stored_at timestamp"
# JSON types that each field of an order must have.
TEXTS, INTEGERS = ("msg_id", "currency", "sent_at"), ("user_id", "item_id")
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"

ORDER_REVENUE_SQL = r"""
WITH v AS (SELECT "timestamp" AS stored, "partition", "offset", decode(value) AS v FROM topic_records WHERE topic = 'orders'),
j AS (SELECT * FROM v WHERE json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.msg_id') = 'VARCHAR'
        AND json_type(v, '$.currency') = 'VARCHAR' AND json_type(v, '$.sent_at') = 'VARCHAR'
        AND json_type(v, '$.user_id') IN ('BIGINT', 'UBIGINT') AND json_type(v, '$.item_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(v, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(v, '$.sent_at') AS TIMESTAMPTZ) IS NOT NULL),
o AS (SELECT DISTINCT ON (json_extract_string(v, '$.msg_id')) json_extract_string(v, '$.msg_id') AS msg_id,
             CAST(json_extract_string(v, '$.user_id') AS BIGINT) AS user_id, CAST(json_extract_string(v, '$.amount') AS DECIMAL(28, 2)) AS amount,
             upper(json_extract_string(v, '$.currency')) AS currency,
             CAST(CAST(json_extract_string(v, '$.sent_at') AS TIMESTAMPTZ) AS DATE) AS day
      FROM j ORDER BY json_extract_string(v, '$.msg_id'), stored, "partition", "offset")
SELECT day, upper(p.country) AS country, currency, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM o LEFT JOIN user_profiles p ON p.user_id = o.user_id GROUP BY 1, 2, 3
"""


def order_fields(value: Column) -> Column:
    """Struct of a message's typed order; null unless the whole value is one JSON object with all fields of the right type."""
    def typed(v: Column) -> Column:
        field = {name: F.variant_get(v, f"$.{name}", "variant") for name in (*TEXTS, *INTEGERS, "amount")}
        kind = {name: F.schema_of_variant(f) for name, f in field.items()}
        sent = F.try_variant_get(field["sent_at"], "$", "string")
        at = F.when(F.regexp_like(sent, F.lit(ISO_UTC)), sent.try_cast("timestamp"))
        amount = F.try_variant_get(field["amount"], "$", "decimal(28,2)")
        valid = at.isNotNull() & amount.isNotNull() & (kind["amount"].isin("BIGINT", "DOUBLE", "FLOAT") | kind["amount"].startswith("DECIMAL"))
        for name in TEXTS:
            valid = valid & (kind[name] == "STRING")
        for name in INTEGERS:
            valid = valid & (kind[name] == "BIGINT")
        return F.when(valid, F.struct(
            F.try_variant_get(field["msg_id"], "$", "string").alias("msg_id"), *[F.try_variant_get(field[n], "$", "long").alias(n) for n in INTEGERS],
            amount.alias("amount"), F.upper(F.try_variant_get(field["currency"], "$", "string")).alias("currency"), at.alias("sent_at")))

    return F.transform(F.array(parse_json_text(value)), typed)[0]


class OrderTable:
    """Orders from a topic, each message id once, with messages that are no orders in a table of rejects.

    If an earlier copy of an order arrives in a later micro-batch, it takes the place of the stored one.
    """

    def __init__(self, spark: SparkSession, base: str, name: str):
        self.base, self.spark = base, spark
        self.orders = BucketedTable(spark, f"{base}/orders", ORDER_COLUMNS, ["msg_id"],
                                    one_per_key(["msg_id"], ["stored_at", "partition", "offset"]), name=name)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(order_fields(F.col("value")).alias("order"), F.col("timestamp").alias("stored_at"), "partition", "offset", "value").persist()
        try:
            self.orders.merge(rows.where("order is not null").select("order.*", "stored_at", "partition", "offset"))
            write_batch(rows.where("order is null").drop("order"), f"{self.base}/rejects", batch_name(run_tag(self.base), batch_id))
        finally:
            rows.unpersist()

    def ingest(self, records: DataFrame) -> None:
        """Store the orders of a topic stream; its progress is committed once a batch is written."""
        own = records.where(F.col("topic") == "orders")
        run_available(own.writeStream.foreachBatch(self._write), f"{self.base}/checkpoint")

    def rejects(self) -> DataFrame:
        return read_output(self.spark, f"{self.base}/rejects", REJECT_COLUMNS)


def revenue(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Orders and their exact total per day, country of the customer and currency. Amounts of a user are summed before the join."""
    per_user = orders.groupBy("user_id", F.to_date("sent_at").alias("day"), "currency").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    placed = per_user.join(profiles.select("user_id", F.upper("country").alias("country")), "user_id", "left")
    return placed.groupBy("day", "country", "currency").agg(F.sum("n").alias("orders"), F.sum("total").cast("decimal(28,2)").alias("revenue"))


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day, country and currency from the order messages of a topic."""
    name = f"orders_{uuid.uuid4().hex[:12]}"
    table = OrderTable(spark, work_dir(spark, name), name)
    table.ingest(stream_table(spark, data_dir, "topic_records"))
    return revenue(spark.table(name), load(spark, data_dir, "user_profiles"))
