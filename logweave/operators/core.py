"""Row, key and ordering operators in the shape of the classic pair-dataset API.

Each operator takes and returns DataFrames (actions return values) and is a
plain composition of built-in column expressions, so Catalyst keeps it in
whole-stage code generation and combines aggregates map-side before the
shuffle. Keys are column names; "pairs" are rows with a key column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.operators.windows import blocked_running

# --- projections, filters, mapping -----------------------------------------


def select(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Project columns (pruned at the scan when they come straight from a file)."""
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def map_rows(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One output row per input row with new or replaced columns."""
    return df.withColumns(dict(exprs))


def flat_map(df: DataFrame, array_expr: Column, name: str, keep: Sequence[str] = (),
             position: str | None = None) -> DataFrame:
    """Zero or more rows per input row, one per element of ``array_expr``."""
    if position:
        return df.select(*keep, F.posexplode(array_expr).alias(position, name))
    return df.select(*keep, F.explode(array_expr).alias(name))


def flat_map_to_pair(df: DataFrame, pairs_expr: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Zero or more (key, value) rows per input row from an ``array<struct<key, value>>``."""
    return df.select(*keep, F.inline(pairs_expr))


def map_partitions(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
                   schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` batch by batch inside each partition (Arrow batches, no per-row calls).

    Setup that ``fn`` closes over is shared by all batches of a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)
    return df.mapInArrow(run, schema)


def map_partitions_with_index(df: DataFrame, fn: Callable[[int, pa.RecordBatch], pa.RecordBatch],
                              schema: T.StructType | str) -> DataFrame:
    """As :func:`map_partitions`, also passing the partition number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        index = TaskContext.get().partitionId()
        for batch in batches:
            yield fn(index, batch)
    return df.mapInArrow(run, schema)


def sample(df: DataFrame, fraction: float, seed: int = 42, with_replacement: bool = False,
           by: str | None = None) -> DataFrame:
    """A Bernoulli (or Poisson, with replacement) sample.

    With ``by`` the decision is a hash of that column and the seed, so it
    does not depend on partitioning and equal ids are kept or dropped together.
    """
    if by is None:
        return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(by)), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))


def take_sample(df: DataFrame, num: int, seed: int = 42, with_replacement: bool = False,
                order: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``num`` rows (all rows when fewer and without replacement), repeatable for the seed.

    Without replacement: the ``num`` rows with the smallest seeded hash of
    the ``order`` columns. With replacement: rows get dense positions and
    ``num`` seeded draws are joined to them, so a row may come back several times.
    """
    cols = list(order or df.columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    if not with_replacement:
        return df.orderBy(h, *cols).limit(num)
    # Dense positions in seeded-hash order; blocks are ranges of the hash's high bits.
    hashed = df.withColumn("_h", h)
    numbered = blocked_running(hashed, [], [F.col("_h"), *[F.col(c) for c in cols]],
                               F.shiftright("_h", 48), position_col="_pos").drop("_h")
    total = numbered.count()
    if total == 0:
        return df.limit(0)
    spark = df.sparkSession
    draws = spark.range(num).select(
        (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)) + 1).alias("_pos"))
    return numbered.join(draws, "_pos").drop("_pos")


def drop_invalid_keys(df: DataFrame, key: str, junk: Sequence = ()) -> DataFrame:
    """Rows whose key is not null and not one of the ``junk`` values, before a keyed shuffle."""
    cond = F.col(key).isNotNull()
    if junk:
        cond = cond & ~F.col(key).isin(list(junk))
    return df.where(cond)


# --- aggregation ------------------------------------------------------------

_OPS = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "mean": F.avg,
        "any": F.bool_or, "all": F.bool_and}


def count(df: DataFrame) -> int:
    return df.count()


def reduce(df: DataFrame, col: str, op: str) -> object:
    """Combine all values of a column with an associative, commutative op (one number back)."""
    return df.agg(_OPS[op](col).alias("v")).first()["v"]


def aggregate(df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """A one-row fold whose result shape may differ from the input (several aggregates at once)."""
    return df.agg(*[expr.alias(name) for name, expr in aggs.items()])


def count_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows per key, kept distributed (not returned to the driver)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def reduce_by_key(df: DataFrame, key: str, col: str, op: str, name: str | None = None) -> DataFrame:
    """Merge the values of each key, combined map-side before the shuffle."""
    return df.groupBy(key).agg(_OPS[op](col).alias(name or col))


def group_by_key(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Every value of each key in one sorted list; nulls kept by wrapping values in structs.

    Prefer :func:`reduce_by_key` when the values are only combined afterwards.
    """
    grouped = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(col).alias("v")))).alias("_l"))
    return grouped.select(key, F.transform("_l", lambda s: s["v"]).alias(name or col))


def combine_by_key(df: DataFrame, key: str, partials: Mapping[str, Column],
                   merge: Mapping[str, Column], finish: Mapping[str, Column] | None = None) -> DataFrame:
    """General per-key combine in native aggregates: combiners per partition, merged, then finished.

    ``partials`` create a combiner per key within each input partition (for
    example sum and count), ``merge`` combines those combiners per key, and
    ``finish`` builds the result (for example sum / count). The merge must be
    associative and commutative, so how rows fall into partitions never
    changes the result.
    """
    first = df.groupBy(key, F.spark_partition_id().alias("_part")).agg(
        *[e.alias(n) for n, e in partials.items()])
    out = first.groupBy(key).agg(*[e.alias(n) for n, e in merge.items()])
    if finish:
        out = out.select(key, *[e.alias(n) for n, e in finish.items()])
    return out


def fold_by_key(df: DataFrame, key: str, col: str, zero, op: str = "sum") -> DataFrame:
    """Merge values per key starting from ``zero`` (which must be neutral for ``op``)."""
    return df.groupBy(key).agg(F.coalesce(_OPS[op](col), F.lit(zero)).alias(col))


def aggregate_by_key(df: DataFrame, key: str, aggs: Mapping[str, Column]) -> DataFrame:
    """Several aggregates per key in one pass."""
    return df.groupBy(key).agg(*[e.alias(n) for n, e in aggs.items()])


def distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


# --- ordering and limits ----------------------------------------------------

def order_by(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Global sort (range partitioned, then sorted within partitions)."""
    return df.orderBy(*cols)


def sort_by(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Sort within each partition only; no shuffle."""
    return df.sortWithinPartitions(*cols)


def sort_by_key(df: DataFrame, key: str, ascending: bool = True) -> DataFrame:
    return df.orderBy(F.col(key).asc() if ascending else F.col(key).desc())


def take(df: DataFrame, n: int) -> DataFrame:
    return df.limit(n)


def first(df: DataFrame, *order: str | Column) -> DataFrame:
    """The first row in ``order`` (a per-partition top-1 and one merge)."""
    return df.orderBy(*order).limit(1)


def take_ordered(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-partition top-k."""
    return df.orderBy(*order).limit(n)


def with_position(df: DataFrame, order: Sequence[Column], block: Column, name: str = "position") -> DataFrame:
    """Expose the global order as a 1-based column without a single-partition window.

    ``block`` must not decrease along ``order`` (for example the minute of a
    leading timestamp); rows are numbered per block in parallel.
    """
    return blocked_running(df, [], list(order), block, position_col=name)


class TooManyRows(RuntimeError):
    """Raised by :func:`collect` when a result is larger than the caller allowed."""


def collect(df: DataFrame, max_rows: int) -> list:
    """Bring a small result to the driver; fail instead of pulling more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRows(f"result has more than {max_rows} rows")
    return rows


def union(*dfs: DataFrame) -> DataFrame:
    """Concatenate results by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def over_partition(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   exprs: Mapping[str, Column]) -> DataFrame:
    """Window values per ``PARTITION BY`` group without collapsing rows.

    ``exprs`` are window functions without their window, for example
    ``{"rn": F.row_number(), "running": F.sum("bytes")}``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({n: e.over(w) for n, e in exprs.items()})
