"""User functions on the vectorised path: Arrow-batched UDFs, partial-then-merge combiners,
table functions, side effects and observed counters."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_udf(df: DataFrame, fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str,
            col: str, name: str) -> DataFrame:
    """Apply a vectorised user function to a column, one Arrow batch at a time."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(F.col(col)))


def combine_udaf(df: DataFrame, key: str | Sequence[str], value: str, create: Callable, merge_value: Callable,
                 merge_combiners: Callable, result_type: str, finish: Callable = lambda state: state) -> DataFrame:
    """Per-key combine with Python functions: combiners per partition first, then merged per key.

    Each task folds its rows into one combiner per key (``create`` and
    ``merge_value``), so the shuffle carries at most one small state per key
    and task; ``merge_combiners`` then folds those states per key and ``finish``
    turns the last one into the column ``result``. A hot key sends one state per
    task, never all its rows. Keys keep their exact values; null is a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_fields = [df.schema[k] for k in keys]
    arrow_types = [to_arrow_type(f.dataType) for f in key_fields]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    result_arrow = to_arrow_type(df.sparkSession.range(0).select(F.lit(None).cast(result_type)).schema[0].dataType)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            for k, v in zip(zip(*columns), batch.column(value).to_pylist()):
                acc[k] = merge_value(acc[k], v) if k in acc else create(v)
        arrays = [pa.array([k[i] for k in acc], t) for i, t in enumerate(arrow_types)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(map(pickle.dumps, acc.values()), pa.binary())], [*keys, "_state"])

    def final(states: pa.Table) -> pa.Table:
        merged = reduce(merge_combiners, map(pickle.loads, states.column("_state").to_pylist()))
        return states.select(keys).slice(0, 1).append_column("result", pa.array([finish(merged)], result_arrow))

    states = df.select(*keys, value).mapInArrow(partial, f"{key_ddl}, _state binary")
    return states.groupBy(*keys).applyInArrow(final, f"{key_ddl}, result {result_type}")


def flat_map_udtf(df: DataFrame, udtf_cls: type, return_type: str, *args: Column) -> DataFrame:
    """Run a Python table function on every row (many output rows per input row), joined laterally."""
    fn = F.udtf(udtf_cls, returnType=return_type)
    return df.lateralJoin(fn(*[a.outer() for a in args]))


def foreach(df: DataFrame, fn: Callable) -> None:
    """Run a side effect for every row, on the executors."""
    df.foreach(fn)


def foreach_partition(df: DataFrame, fn: Callable[[Iterator], None]) -> None:
    """Run a side effect once per partition (shared setup, for example one connection per task)."""
    df.foreachPartition(fn)


def counters(df: DataFrame, name: str, metrics: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """Count things while a job runs: read ``observation.get`` after the first action."""
    obs = Observation(name)
    return df.observe(obs, *[e.alias(n) for n, e in metrics.items()]), obs


def broadcast_lookup(df: DataFrame, col: str, mapping: Mapping, name: str, default=None) -> DataFrame:
    """Look a column up in a small read-only mapping shipped with the plan as a literal map."""
    if not mapping:
        return df.withColumn(name, F.lit(default))
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.try_element_at(m, F.col(col))
    return df.withColumn(name, F.coalesce(value, F.lit(default)) if default is not None else value)
