"""Documents with equal texts, with frequent texts split from the rest.

Texts are compared by their SHA-256. A Misra-Gries summary finds every digest that could
belong to more than one row in 10,000. Those few are counted exactly, and what is kept of
each goes to all tasks, so their rows are decided where they are read and never meet in
one task. All other digests are dealt out by an ordinary shuffle; none of them is frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.sources.tables import load
from logweave.staging import staged

#: Share of all rows from which a digest counts as frequent. At most its inverse are, which bounds what is broadcast.
FREQUENT = 1e-4


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, doc_id, digest, row): the rows of ``docs`` in one column, and a number that tells equal rows apart."""
    return docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                       F.monotonically_increasing_id().alias("row"))


def _frequent(rows: DataFrame) -> DataFrame:
    """(digest, last, group_size) of frequent digests; ``last`` holds doc_id and row of the one to keep."""
    summary = rows.select(F.hex("digest").alias("digest")).stat.freqItems(["digest"], FREQUENT)
    candidates = summary.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))
    return staged(rows.join(F.broadcast(candidates), "digest").groupBy("digest")
                  .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
                  .where("group_size > 1"), "frequent-texts")


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id long, text string; other columns are ignored) by equal text.

    Returns one row per input row: doc_id, keep_id (largest doc_id of the group), group_size, kept and
    text_sha256. Null counts as the empty text. One row of each group is kept, also among repeated rows;
    a null doc_id is smaller than any other.
    """
    rows = staged(_keyed(docs.select("doc_id", "text")).drop("doc"), "text-digests")
    frequent = _frequent(rows)
    same = Window.partitionBy("digest")
    rest = (rows.join(F.broadcast(frequent), "digest", "left_anti")
            .withColumn("at", F.row_number().over(same.orderBy(F.desc("doc_id"), F.desc("row"))))
            .select("doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"),
                    (F.col("at") == 1).alias("kept"), "digest"))
    split = (rows.join(F.broadcast(frequent), "digest")
             .select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "digest"))
    return split.union(rest).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def keep_one_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of each group of equal texts, the one with the largest doc_id. Columns stay as they are.

    Rows of frequent texts are removed where they are read; only what is left of the others is shuffled.
    """
    rows = staged(_keyed(docs), "texts")
    frequent = F.broadcast(_frequent(rows))
    order = Window.partitionBy("digest").orderBy(F.desc("doc_id"), F.desc("row"))
    rest = rows.join(frequent, "digest", "left_anti").withColumn("at", F.row_number().over(order)).where("at = 1")
    split = rows.join(frequent, "digest").where("row = last.row")
    return split.select("doc.*").union(rest.select("doc.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of the whole documents table."""
    return equal_texts(load(spark, data_dir, "documents", ["doc_id", "text"]))
