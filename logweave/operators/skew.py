"""Skew toolkit: find hot keys, report them, and aggregate or join around them.

A single key may hold a third of all rows. Every operator here keeps such a key
from landing whole in one task: hot keys are found with a map-side combined
count and a top-k, hot rows are spread over salt values or joined against a
broadcast of the (bounded) hot-key side, and the rest goes through the normal
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_join, in_list


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key (null is a key of its own), combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_keys(counts: DataFrame, key: str, n: int, count_col: str = "n",
             rank_col: str = "rank") -> DataFrame:
    """The ``n`` keys with the largest counts, ties broken by key ascending, null first.

    Planned as a per-partition top-k followed by one merge of at most
    ``n`` rows per partition; the ranking window then runs over ``n`` rows.
    """
    order = [F.col(count_col).desc(), F.col(key).asc_nulls_first()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def row_sample(df: DataFrame, fraction: float, seed: int, row_id: Sequence[str] | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, repeatable for ``seed``.

    With ``row_id`` (columns that identify a physical row, such as the file
    name and the row's index in it) the decision is a seeded hash of that
    identity, so the sample does not change with partitioning or cluster
    size. Without it Spark's per-partition sampler is used.
    """
    if not row_id:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id]), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))


def hot_keys(df: DataFrame, key: str, n: int = 10, fraction: float = 1.0, seed: int = 42,
             row_id: Sequence[str] | None = None) -> DataFrame:
    """Most frequent keys as ``(rank, key, n)``; with ``fraction < 1`` counts are sample counts."""
    src = df.select(key, *(row_id or []))
    if fraction < 1.0:
        src = row_sample(src, fraction, seed, row_id)
    return top_keys(key_counts(src.select(key), key), key, n).select("rank", key, "n")


def hot_keys_estimated(df: DataFrame, key: str, n: int = 10, fraction: float = 0.1,
                       seed: int = 42, row_id: Sequence[str] | None = None) -> DataFrame:
    """Hot keys from a Bernoulli sample, with counts scaled back up to the full data."""
    top = hot_keys(df, key, n=n, fraction=fraction, seed=seed, row_id=row_id)
    return top.select("rank", key, (F.col("n") / F.lit(fraction)).alias("n_est"))


def skew_report(df: DataFrame, key: str, threshold: float = 100.0,
                is_junk: Callable[[Column], Column] | None = None) -> DataFrame:
    """Keys whose count is at least ``threshold`` times the median key count.

    The median is the exact median of the per-key counts of non-null keys. It
    is one number, fetched to the driver and used as a literal, so the report
    needs no cross join. Each flagged key is labelled ``null``, ``junk`` or
    ``valid``.
    """
    counts = key_counts(df, key)
    median = counts.where(F.col(key).isNotNull()).agg(F.percentile("n", 0.5)).first()[0]
    if median is None:
        return counts.select(key, "n", F.lit(None).cast("double").alias("ratio"),
                             F.lit(None).cast("string").alias("label")).limit(0)
    junk = is_junk(F.col(key)) if is_junk is not None else F.lit(False)
    ratio = F.col("n") / F.lit(float(median))
    label = (F.when(F.col(key).isNull(), "null").when(junk, "junk").otherwise("valid"))
    return (counts.withColumn("ratio", ratio)
            .where(F.col("ratio") >= threshold)
            .select(key, "n", "ratio", label.alias("label")))


def salt(id_col: Column | str, salts: int) -> Column:
    """Salt value in ``[0, salts)`` from a stable hash of a row id, so a retried task salts alike."""
    return F.pmod(F.xxhash64(id_col), F.lit(salts)).cast("int")


# Partial aggregates a salted first step emits, and how the second step merges them.
def _request_partials(id_col: str, bytes_col: str, latency_col: str, host_col: str) -> list[Column]:
    return [
        F.count(id_col).alias("_requests"),
        F.sum(bytes_col).alias("_bytes"),
        F.sum(latency_col).alias("_lat_sum"),
        F.count(latency_col).alias("_lat_n"),
        F.collect_set(host_col).alias("_hosts"),
    ]


def _merge_request_partials() -> list[Column]:
    return [
        F.sum("_requests").alias("requests"),
        F.sum("_bytes").alias("total_bytes"),
        (F.sum("_lat_sum") / F.sum("_lat_n")).alias("mean_latency"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_hosts")))).cast("long").alias("hosts"),
    ]


def request_totals(df: DataFrame, key: str, id_col: str = "req_id", bytes_col: str = "bytes",
                   latency_col: str = "latency_ms", host_col: str = "host") -> DataFrame:
    """Plain per-key request totals: requests, total bytes, mean latency, distinct hosts.

    Expects one row per request (ids already deduplicated).
    """
    return df.groupBy(key).agg(
        F.count(id_col).alias("requests"),
        F.sum(bytes_col).alias("total_bytes"),
        F.avg(latency_col).alias("mean_latency"),
        F.count_distinct(host_col).alias("hosts"),
    )


def salted_request_totals(df: DataFrame, key: str, salts: int = 32, id_col: str = "req_id",
                          bytes_col: str = "bytes", latency_col: str = "latency_ms",
                          host_col: str = "host") -> DataFrame:
    """Per-key request totals in two steps: by (key, salt), then by key.

    Sums and counts merge by addition and the mean is rebuilt from them. The
    distinct hosts are carried as a set per (key, salt); sets are bounded by the
    number of hosts, not by the number of rows of the key.
    """
    salted = df.withColumn("_salt", salt(id_col, salts))
    first = salted.groupBy(key, "_salt").agg(*_request_partials(id_col, bytes_col, latency_col, host_col))
    return first.groupBy(key).agg(*_merge_request_partials())


def hot_key_values(df: DataFrame, key: str, n: int = 10) -> list:
    """The top-``n`` keys by rows as a driver-side list (at most ``n`` values).

    Fetching this bounded list once keeps later splits from re-running the
    count over the whole input for every branch that uses it.
    """
    return [r[key] for r in hot_keys(df, key, n).collect()]


def split_hot(df: DataFrame, key: str, hot: Sequence) -> tuple[DataFrame, DataFrame]:
    """Split rows by membership in a bounded hot-key list, comparing null keys safely."""
    cond = in_list(F.col(key), hot)
    return df.where(cond), df.where(~cond)


def isolated_request_totals(df: DataFrame, key: str, hot: Sequence, salts: int = 32) -> DataFrame:
    """Request totals with hot keys aggregated apart (salted) and the rest plainly, then unioned."""
    hot_rows, rest = split_hot(df, key, hot)
    return salted_request_totals(hot_rows, key, salts).unionByName(request_totals(rest, key))


def skew_join(big: DataFrame, small: DataFrame, on: str, hot: Sequence,
              how: str = "inner") -> DataFrame:
    """Join with hot keys handled by broadcast and the rest by a normal shuffle join.

    ``hot`` is a bounded list of hot keys. The small side's rows for those keys
    are broadcast to every task holding hot rows (after checking their count),
    so no task receives a whole hot key; the remaining keys take the usual
    shuffle path. Rows without a key match nothing and are not shuffled. Inner and left joins only; the union equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    hot = [k for k in hot if k is not None]
    cond = in_list(F.col(on), hot)
    small_hot = small.where(cond)
    hot_part = broadcast_join(big.where(cond), small_hot, on, how)
    keyed = F.col(on).isNotNull()
    out = hot_part.unionByName(big.where(~cond & keyed).join(small.where(~cond & keyed), on, how))
    if how == "inner":
        return out
    return out.unionByName(big.where(~keyed).join(F.broadcast(small.limit(0)), on, how))


def isolated_aggregate(df: DataFrame, key: str, hot: Sequence, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate hot keys apart from the rest and union: each key still appears once.

    The hot part is grouped on its own, where Spark's map-side partial
    aggregation reduces each hot key to one row per task before the shuffle.
    """
    hot_rows, rest = split_hot(df, key, hot)
    return hot_rows.groupBy(key).agg(*aggs).unionByName(rest.groupBy(key).agg(*aggs))
