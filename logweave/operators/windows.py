"""Ordered numbering and running totals that do not put a whole key in one task.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. For
a key holding a third of the data that task is the whole job. The functions
here cut each key into ordered blocks (for example one per minute of a
timestamp that leads the sort order), number and sum rows inside each block in
parallel, and add the totals of all earlier blocks. The block table has one
row per key and block, far smaller than the rows, so its own window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.staging import staged


def _join_blocks(rows: DataFrame, blocks: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join per-block values back to the rows on key columns and block, null keys matching null."""
    renamed = blocks
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_b_{c}")
    cond = None
    for c in on:
        eq = rows[c].eqNullSafe(renamed[f"_b_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(renamed, cond).drop(*[f"_b_{c}" for c in on])


def blocked_running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], block: Column,
                    position_col: str = "position", sum_of: Column | None = None,
                    sum_col: str = "running_sum") -> DataFrame:
    """Add a 1-based position and optionally a running sum per key, in ``order``.

    ``block`` must be non-decreasing along ``order`` within each key (for
    example ``date_trunc('minute', ts)`` when ``ts`` leads the order). The
    result equals ``row_number()`` and a running ``sum`` over
    ``Window.partitionBy(keys).orderBy(order)``. A null value of ``sum_of``
    counts as zero in the running sum.
    """
    keys = list(keys)
    blk = df.withColumn("_blk", block)
    if sum_of is not None:
        blk = blk.withColumn("_v", F.coalesce(sum_of, F.lit(0)))
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order)
    blk = blk.withColumn("_rn", F.row_number().over(inner))
    totals_aggs = [F.count(F.lit(1)).alias("_blk_n")]
    if sum_of is not None:
        blk = blk.withColumn("_rs", F.sum("_v").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
        totals_aggs.append(F.sum("_v").alias("_blk_sum"))
    totals = blk.groupBy(*keys, "_blk").agg(*totals_aggs)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_n_before", F.coalesce(F.sum("_blk_n").over(before), F.lit(0)))
    cols = [*keys, "_blk", "_n_before"]
    if sum_of is not None:
        totals = totals.withColumn("_s_before", F.coalesce(F.sum("_blk_sum").over(before), F.lit(0)))
        cols.append("_s_before")
    joined = _join_blocks(blk, totals.select(*cols), [*keys, "_blk"])
    joined = joined.withColumn(position_col, (F.col("_n_before") + F.col("_rn")).cast("long"))
    drop = ["_blk", "_rn", "_n_before"]
    if sum_of is not None:
        joined = joined.withColumn(sum_col, (F.col("_s_before") + F.col("_rs")).cast("long"))
        drop += ["_v", "_rs", "_s_before"]
    return joined.drop(*drop)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                  position_col: str, sum_col: str) -> DataFrame:
    """Single-window form of :func:`blocked_running`, for inputs with no hot key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w).cast("long"))
            .withColumn(sum_col, F.coalesce(
                F.sum(F.coalesce(value, F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                F.lit(0)).cast("long")))


def blocked_previous(df: DataFrame, keys: Sequence[str], order_col: str, block: Column,
                     prev_col: str = "prev") -> DataFrame:
    """Add the previous value of ``order_col`` per key (like ``lag``), computed block by block.

    Inside a block the previous row comes from a window over (key, block);
    for a block's first row it is the largest value of the key's nearest
    earlier block. ``block`` must not decrease along ``order_col``.
    """
    keys = list(keys)
    blk = df.withColumn("_blk", block)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    blk = blk.withColumn("_p", F.lag(order_col).over(inner))
    tops = blk.groupBy(*keys, "_blk").agg(F.max(order_col).alias("_top"))
    tops = tops.withColumn("_prev_blk", F.lag("_top").over(Window.partitionBy(*keys).orderBy("_blk")))
    joined = _join_blocks(blk, tops.select(*keys, "_blk", "_prev_blk"), [*keys, "_blk"])
    return joined.withColumn(prev_col, F.coalesce("_p", "_prev_blk")).drop("_blk", "_p", "_prev_blk")


def blocked_last_before(df: DataFrame, keys: Sequence[str], order_col: str, block: Column,
                        value: Column, name: str) -> DataFrame:
    """Add, per row, the greatest non-null ``value`` among earlier rows of its key (by ``order_col``).

    ``value`` is typically ``when(condition, struct(order_col, ...))``, which
    gives "the last earlier row meeting the condition". Computed per (key,
    block) in parallel plus a prefix over the key's earlier blocks, so one
    key is never a single task. ``block`` must not decrease along ``order_col``.
    """
    keys = list(keys)
    blk = df.withColumn("_blk", block).withColumn("_v", value)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.withColumn("_in", F.max("_v").over(inner))
    tops = blk.groupBy(*keys, "_blk").agg(F.max("_v").alias("_top"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_prev_blk", F.max("_top").over(earlier))
    joined = _join_blocks(blk, tops.select(*keys, "_blk", "_prev_blk"), [*keys, "_blk"])
    return joined.withColumn(name, F.coalesce("_in", "_prev_blk")).drop("_blk", "_v", "_in", "_prev_blk")


def ranged_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], position_col: str = "position",
                   sums: dict[str, str] | None = None) -> DataFrame:
    """Add a 1-based position per key in ``order``, and running sums, with blocks cut from the data.

    The rows are range-partitioned by key and order, so Spark's own sampling
    chooses edges that give blocks of similar size however the rows are spread
    over keys or time. A block that continues a key from earlier blocks adds
    their totals. A partition edge cuts at most one key, so there are fewer such
    blocks than partitions, which bounds the table that is broadcast.

    ``sums`` maps a new column to the column it totals (nulls count as zero).
    ``order`` should end in a column that tells rows apart: ties are numbered
    in any order and cannot be cut into several blocks. Null keys form a key
    of their own.
    """
    keys, order, sums = list(keys), list(order), sums or {}
    dealt = staged(df.repartitionByRange(*keys, *order).withColumn("_blk", F.spark_partition_id()), "ranged")
    inner = Window.partitionBy("_blk", *keys).orderBy(*order)
    rows = dealt.withColumn(position_col, F.row_number().over(inner).cast("long"))
    upto = inner.rowsBetween(Window.unboundedPreceding, 0)
    for name, value in sums.items():
        rows = rows.withColumn(name, F.sum(F.coalesce(F.col(value), F.lit(0))).over(upto))
    totals = dealt.groupBy("_blk", *keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(f"_t_{n}") for n, v in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    added = {position_col: "_n", **{n: f"_t_{n}" for n in sums}}
    offsets = (totals.select("_blk", *keys, *[F.sum(t).over(before).alias(f"_o_{n}") for n, t in added.items()])
               .where(F.col(f"_o_{position_col}").isNotNull()))
    joined = _join_blocks_left(rows, F.broadcast(offsets), ["_blk", *keys])
    for name in added:
        joined = joined.withColumn(name, F.col(name) + F.coalesce(F.col(f"_o_{name}"), F.lit(0)))
    return joined.drop("_blk", *[f"_o_{n}" for n in added])


def _join_blocks_left(rows: DataFrame, blocks: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left form of :func:`_join_blocks`: rows without a matching block stay."""
    for c in on:
        blocks = blocks.withColumnRenamed(c, f"_b_{c}")
    cond = None
    for c in on:
        eq = rows[c].eqNullSafe(blocks[f"_b_{c}"])
        cond = eq if cond is None else cond & eq
    return rows.join(blocks, cond, "left").drop(*[f"_b_{c}" for c in on])


def ranged_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the last non-null ``value`` among the earlier rows of a key, in ``order``, with blocks cut from the data.

    Blocks are cut as in :func:`ranged_running`, so a key that holds a third of all rows is spread over
    as many tasks. What the blocks before it end with is handed to a block that continues a key.
    """
    keys, order = list(keys), list(order)
    dealt = staged(df.withColumn("_value", value).repartitionByRange(*keys, *order).withColumn("_blk", F.spark_partition_id()), "ranged")
    earlier = Window.partitionBy("_blk", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn(name, F.last("_value", ignorenulls=True).over(earlier)).drop("_value")
    ends = dealt.groupBy("_blk", *keys).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("_blk", *keys, F.last("_end", ignorenulls=True).over(before).alias("_handed")).where("_handed is not null")
    # Fewer rows than blocks, since an edge between two blocks cuts at most one key.
    joined = _join_blocks_left(rows, F.broadcast(handed), ["_blk", *keys])
    return joined.withColumn(name, F.coalesce(name, "_handed")).drop("_blk", "_handed")
