"""Running positions and sums over ranges cut from the data."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.windows import ranged_previous, ranged_running


def test_same_as_a_plain_window_with_one_hot_key_and_null_keys(spark):
    # Made-up rows: nearly all belong to one key and fall into one minute.
    rows = spark.range(20000).select(
        "id", F.when(F.col("id") % 50 > 0, 1).when(F.col("id") % 100 > 0, F.col("id") % 7).alias("k"),
        F.pmod(F.xxhash64("id"), F.lit(60)).alias("second"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("v"))
    found = ranged_running(rows, ["k"], ["second", "id"], "at", {"total": "v"})
    upto = Window.partitionBy("k").orderBy("second", "id")
    want = rows.select("*", F.row_number().over(upto).cast("long").alias("at"), F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("total"))
    assert found.exceptAll(want).isEmpty() and found.count() == 20000
    assert ranged_running(rows.limit(0), ["k"], ["second"]).count() == 0


def test_last_value_before_is_handed_from_range_to_range(spark):
    # Made-up rows: one key has nearly all, and few of them have a value.
    rows = spark.range(20000).select("id", F.when(F.col("id") % 50 > 0, 1).when(F.col("id") % 100 > 0, F.col("id") % 7).alias("k"),
                                     F.when(F.xxhash64("id") % 3000 == 0, F.col("id")).alias("v"))
    found = ranged_previous(rows, ["k"], ["id"], F.col("v"), "before")
    earlier = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("before", F.last("v", ignorenulls=True).over(earlier))
    assert found.exceptAll(want).isEmpty() and found.count() == 20000
    assert ranged_previous(rows.limit(0), ["k"], ["id"], F.col("v"), "before").count() == 0
