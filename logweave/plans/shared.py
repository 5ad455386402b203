"""Jobs over the shared order, customer and event tables and the document corpus,
using the same operators as the log jobs: hot keys, word count, anti and broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import tokenize
from logweave.operators import core, joins, skew
from logweave.sources.tables import load

EVENTS_HOT_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id ASC NULLS FIRST) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM events GROUP BY user_id)
ORDER BY n DESC, user_id ASC NULLS FIRST LIMIT 10
"""


def events_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent user keys of the event table."""
    return skew.hot_keys(load(spark, data_dir, "events", ["user_id"]), "user_id", n=10)


EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS count FROM events GROUP BY event_type"


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type, kept distributed."""
    return core.count_by_key(load(spark, data_dir, "events", ["event_type"]), "event_type")


DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+')) AS word FROM documents)
GROUP BY word
"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over every whole document text.

    Documents run to tens of thousands of words and the table may arrive as
    one row group, so rows are spread over the cluster before tokenizing.
    """
    docs = load(spark, data_dir, "documents", ["doc_id", "text"])
    spread = docs.repartition(spark.sparkContext.defaultParallelism * 2, "doc_id")
    words = spread.select(F.explode(tokenize("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


ORDERS_WITHOUT_LINEITEMS_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""


def orders_without_lineitems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that no line item refers to (an anti join)."""
    orders = load(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_totalprice"])
    items = load(spark, data_dir, "lineitem", ["l_orderkey"]).withColumnRenamed("l_orderkey", "o_orderkey")
    return joins.exclude_seen(orders, items, "o_orderkey")


CUSTOMER_NATIONS_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""


def customer_nations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their nation name; the nation table goes to every task."""
    customers = load(spark, data_dir, "customer", ["c_custkey", "c_name", "c_nationkey"])
    nations = load(spark, data_dir, "nation", ["n_nationkey", "n_name"]).withColumnRenamed(
        "n_nationkey", "c_nationkey")
    return joins.broadcast_join(customers, nations, "c_nationkey").select("c_custkey", "c_name", "n_name")
