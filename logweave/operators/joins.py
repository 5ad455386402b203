"""Join strategies: checked broadcast, shuffle-hash, sort-merge, cogroup and anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest size of a side that is sent to every task.
MAX_BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: the length of texts and of nested values as JSON, 8 for any other column."""
    total = F.lit(16)
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = F.octet_length(F.to_json(F.struct(column)))
        else:
            size = F.octet_length(column) if isinstance(field.dataType, (T.StringType, T.BinaryType)) else F.lit(8)
        total = total + F.coalesce(size, F.lit(0))
    return total


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df`` take at most ``max_bytes``. Each task adds up its own; no rows are gathered."""
    return (df.agg(F.sum(_row_bytes(df).cast("long"))).first()[0] or 0) <= max_bytes


def broadcast_join(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Map-side join: the small side goes to every task when its size is proven small.

    Above ``max_bytes`` the join falls back to the planner's shuffle join, so a
    side that grew with the data never exhausts executor memory.
    """
    if fits_broadcast(small, max_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def shuffle_hash_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Hash join within each shuffled partition (builds a hash table of the right side)."""
    return left.join(right.hint("shuffle_hash"), on, how)


def sort_merge_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Merge join of two inputs shuffled and sorted on the key."""
    return left.join(right.hint("merge"), on, how)


def exclude_seen(df: DataFrame, seen: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``seen`` (an anti join)."""
    return df.join(seen, key, "left_anti")


def in_list(col: Column, values: Sequence) -> Column:
    """Null-safe membership of ``col`` in a small literal list; never null itself.

    A null in ``values`` matches null keys, which plain ``isin`` cannot do.
    """
    present = [v for v in values if v is not None]
    cond = F.coalesce(col.isin(present), F.lit(False)) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


def cogroup_ids(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str,
                left_name: str, right_name: str) -> DataFrame:
    """Per key, the sorted ids from each side, side by side (empty list when a side has none).

    Each side is reduced to one row per key before the full outer join, so the
    join itself moves one row per key and side.
    """
    def side(df: DataFrame, id_col: str, name: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.sort_array(F.collect_list(id_col)).alias(name)))

    joined = side(left, left_id, left_name).join(side(right, right_id, right_name), key, "full")
    empty = F.array().cast("array<bigint>")
    return joined.select(key, F.coalesce(left_name, empty).alias(left_name),
                         F.coalesce(right_name, empty).alias(right_name))
