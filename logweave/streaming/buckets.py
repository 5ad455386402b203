"""Keyed tables that streams keep up to date, stored in hash buckets with versions of their own.

A micro-batch reads and writes only the buckets that its keys fall into. New versions of these buckets are written
beside the old ones; then one small file, which names the folder of every bucket, is replaced by a rename. A reader
always finds complete versions, and a batch that is repeated merges to the same rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import paths

BUCKETS = 16


def one_per_key(keys: Sequence[str], order: Sequence[str], last: bool = False) -> Callable[[DataFrame], DataFrame]:
    """Keep the first row (or the last) of every key by ``order``, then by the other columns, so that any two runs agree."""
    def reduce(rows: DataFrame) -> DataFrame:
        fields = [*order, *[c for c in rows.columns if c not in (*order, *keys)]]
        best = (F.max if last else F.min)(F.struct(*fields))
        return rows.groupBy(*keys).agg(best.alias("_row")).select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns])
    return reduce


class BucketedTable:
    """A table under ``root`` with the columns of ``schema`` ("name type, ..."), cut into buckets by the hash of ``keys``.

    ``reduce`` makes stored and new rows of the same keys into the rows to keep. Applying it again, or to rows that
    arrive in another order, must give the same rows. With ``name`` the table is also in the catalog, where
    every bucket is a partition. A bucket is written by one task or, when it is large, by several; choose
    ``buckets`` so that a usual one fits in a task. It is fixed once the table has rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame],
                 buckets: int = BUCKETS, name: str | None = None):
        self.spark, self.root, self.keys, self.reduce, self.name = spark, root.rstrip("/"), list(keys), reduce, name
        self.schema = spark.createDataFrame([], schema).schema
        self.buckets = self._state().get("buckets", buckets)
        if name:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, bucket INT) USING parquet PARTITIONED BY (bucket) LOCATION '{self.root}/rows'")
            self._publish(self._state().get("folders", {}))

    def _state(self) -> dict:
        return json.loads(paths.read_text(self.spark, f"{self.root}/_BUCKETS") or "{}")

    def _publish(self, folders: dict[str, str]) -> None:
        """Point the catalog's partitions at the current folders."""
        known = {r.partition.split("=")[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()} if folders else set()
        new = " ".join(f"PARTITION (bucket={b}) LOCATION '{f}'" for b, f in folders.items() if b not in known)
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {new}")
        for b in known & folders.keys():
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION (bucket={b}) SET LOCATION '{folders[b]}'")

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The current rows, from the folders of all buckets; no data file is listed by name."""
        return self._stored(list(self._state().get("folders", {}).values()))

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the buckets they fall into."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")
        # Kept, since the buckets must be known before the rows are written.
        new = self.reduce(rows.select(*self.schema.names)).persist()
        try:
            touched = [str(r.bucket) for r in new.select(bucket).distinct().collect()]
            if not touched:
                return
            folders = self._state().get("folders", {})
            stored = [folders[b] for b in touched if b in folders]
            merged = self.reduce(self._stored(stored).unionByName(new)) if stored else new
            version = f"{self.root}/rows/{uuid.uuid4().hex}"
            merged.select("*", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(version)
        finally:
            new.unpersist()
        changed = {b: f"{version}/bucket={b}" for b in touched}
        paths.write_text(self.spark, f"{self.root}/_BUCKETS", json.dumps({"buckets": self.buckets, "folders": folders | changed}))
        if self.name:
            self._publish(changed)

    def sink(self, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` writer that merges what ``prepare`` makes of each micro-batch."""
        return lambda batch, _: self.merge(prepare(batch))
