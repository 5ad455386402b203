"""Key-value state jobs: replay, snapshot merge, log compaction, conditional writes, lookups, versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import changelog, history
from logweave.operators.tables import VersionedTable
from logweave.session import checkpoint_root, work_dir
from logweave.sources.tables import load

REPLAY_AS_OF = dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc)
COMPACTION_CUTOFF = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
LOOKUP_KEYS = ["cfg:feature-flags", "counter:orders", "queue:depth", "cart:10000000000",
               "session:10000000000", "quota:10000000000", "profile:10000000000", "missing:key"]


def _replay_sql(command_filter: str) -> str:
    """Reference replay, one command at a time per key, as a recursive query.

    ``state`` holds, per key and step ``rn``, whether the key is present and
    its seq and value after that step, and whether the step's command applied.
    """
    ok = "(c.op IN ('put', 'delete') AND (c.if_seq IS NULL OR (s.present AND s.cur_seq = c.if_seq)))"
    return f"""
WITH RECURSIVE L AS (SELECT max(last_seq) AS l FROM kv_snapshot),
cmd AS (
  SELECT key, seq, lower(trim(op)) AS op, value, if_seq,
         row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM kv_commands, L WHERE (L.l IS NULL OR seq > L.l) AND ({command_filter})),
keys AS (SELECT key FROM kv_snapshot UNION SELECT key FROM cmd),
init AS (
  SELECT k.key, s.key IS NOT NULL AS present, s.seq AS cur_seq, s.value AS cur_value
  FROM keys k LEFT JOIN kv_snapshot s ON s.key = k.key),
state(key, rn, present, cur_seq, cur_value, seq, if_seq, ok) AS (
  SELECT key, 0, present, cur_seq, cur_value, NULL::BIGINT, NULL::BIGINT, NULL::BOOLEAN FROM init
  UNION ALL
  SELECT c.key, c.rn,
         CASE WHEN {ok} THEN c.op = 'put' ELSE s.present END,
         CASE WHEN {ok} AND c.op = 'put' THEN c.seq WHEN {ok} THEN NULL ELSE s.cur_seq END,
         CASE WHEN {ok} AND c.op = 'put' THEN c.value WHEN {ok} THEN NULL ELSE s.cur_value END,
         c.seq, c.if_seq, {ok}
  FROM state s JOIN cmd c ON c.key = s.key AND c.rn = s.rn + 1),
final AS (SELECT key, arg_max_null(present, rn) AS present, arg_max_null(cur_seq, rn) AS seq,
                 arg_max_null(cur_value, rn) AS value FROM state GROUP BY key)
"""


CHANGELOG_REPLAY_SQL = _replay_sql("ts <= TIMESTAMPTZ '2025-03-08 00:00:00+00'") + """
SELECT key, value, seq FROM final WHERE present
"""

SNAPSHOT_MERGE_SQL = _replay_sql("TRUE") + """
SELECT key, value, seq,
       (SELECT greatest(coalesce((SELECT max(last_seq) FROM kv_snapshot), 0),
                        coalesce((SELECT max(seq) FROM kv_commands), 0))) AS last_seq
FROM final WHERE present
"""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    return load(spark, data_dir, "kv_snapshot"), load(spark, data_dir, "kv_commands")


def changelog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value state as of 2025-03-08 UTC from the snapshot and the logged writes after it."""
    snap, cmds = _inputs(spark, data_dir)
    return changelog.replay(snap, cmds, as_of=F.lit(REPLAY_AS_OF))


def merged_snapshot(snap: DataFrame, cmds: DataFrame) -> DataFrame:
    """Next snapshot: all pending writes applied, with the new ``last_seq`` in every row."""
    state = changelog.replay(snap, cmds)
    top = [v for v in (changelog.last_applied_seq(snap), cmds.agg(F.max("seq")).first()[0]) if v is not None]
    last_seq = max(top) if top else None
    return state.withColumn("last_seq", F.lit(last_seq).cast("long"))


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshot and commands into the next snapshot, published as a new table version."""
    snap, cmds = _inputs(spark, data_dir)
    table = VersionedTable(spark, work_dir(spark, "kv_state"))
    table.write(snap.select("key", "value", "seq", "last_seq"), sort_by=["key"])
    table.write(merged_snapshot(snap, cmds), sort_by=["key"])
    return table.read()


_COMPACTION_C = """coalesce(
  (SELECT max(k2.seq) FROM kv_commands k2
   WHERE (k2.seq > (SELECT max(last_seq) FROM kv_snapshot) OR (SELECT max(last_seq) FROM kv_snapshot) IS NULL)
     AND k2.ts < TIMESTAMPTZ '2025-03-07 00:00:00+00'),
  (SELECT max(last_seq) FROM kv_snapshot))"""

CHANGELOG_COMPACTION_SQL = _replay_sql(f"seq <= {_COMPACTION_C}") + f"""
SELECT key, seq, 'put' AS op, value, NULL::BIGINT AS if_seq FROM final WHERE present
UNION ALL
SELECT key, seq, op, value, if_seq FROM kv_commands WHERE {_COMPACTION_C} IS NULL OR seq > {_COMPACTION_C}
"""


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command log with history up to the cutoff folded into one put per live key."""
    snap, cmds = _inputs(spark, data_dir)
    compacted = changelog.compact(snap, cmds, F.lit(COMPACTION_CUTOFF))
    table = VersionedTable(spark, work_dir(spark, "kv_log"))
    table.write(compacted, sort_by=["seq"])
    return table.read().select("key", "seq", "op", "value", "if_seq")


COMPARE_AND_SET_SQL = _replay_sql("TRUE") + """
SELECT s.seq, s.key, s.if_seq AS expected,
       CASE WHEN p.present THEN p.cur_seq END AS actual, s.ok AS applied
FROM state s JOIN state p ON p.key = s.key AND p.rn = s.rn - 1
WHERE s.rn > 0 AND s.if_seq IS NOT NULL
"""


def compare_and_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conditional write: expected and actual version and whether it applied."""
    snap, cmds = _inputs(spark, data_dir)
    return changelog.conditional_outcomes(snap, cmds)


KEY_LOOKUP_SQL = _replay_sql("TRUE") + """
, wanted AS (SELECT DISTINCT unnest(['cfg:feature-flags', 'counter:orders', 'queue:depth', 'cart:10000000000',
  'session:10000000000', 'quota:10000000000', 'profile:10000000000', 'missing:key']) AS key)
SELECT w.key, f.key IS NOT NULL AS found, f.value, f.seq
FROM wanted w LEFT JOIN (SELECT * FROM final WHERE present) f ON f.key = w.key
"""


def key_lookup(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Current value of a batch of keys, read from the merged state stored sorted by key."""
    keys = list(dict.fromkeys(keys or LOOKUP_KEYS))
    snap, cmds = _inputs(spark, data_dir)
    table = VersionedTable(spark, work_dir(spark, "kv_lookup"))
    table.write(merged_snapshot(snap, cmds), sort_by=["key"])
    state = table.read().where(F.col("key").isin(keys)).select("key", "value", "seq")
    wanted = spark.createDataFrame([(k,) for k in keys], "key string")
    # At most one state row per requested key, so the broadcast side is bounded by the key list.
    hits = wanted.join(F.broadcast(state.withColumn("found", F.lit(True))), "key", "left")
    return hits.select("key", F.coalesce("found", F.lit(False)).alias("found"), "value", "seq")


SNAPSHOT_RESTORE_SQL = "SELECT key, value, seq, last_seq FROM kv_snapshot"


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the snapshot as version 1, the merge as version 2, then return to version 1."""
    snap, cmds = _inputs(spark, data_dir)
    table = VersionedTable(spark, work_dir(spark, "kv_versions"))
    first = table.write(snap.select("key", "value", "seq", "last_seq"), sort_by=["key"])
    table.write(merged_snapshot(snap, cmds), sort_by=["key"])
    table.restore(first)
    return table.read()


KEY_VALUE_HISTORY_SQL = _replay_sql("TRUE") + """
, writes AS (
  SELECT key, cur_value AS value, seq, present AS put FROM state WHERE rn > 0 AND ok
  UNION ALL SELECT key, cur_value, cur_seq, TRUE FROM state WHERE rn = 0 AND present)
SELECT key, value, seq AS from_seq, until_seq
FROM (SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS until_seq FROM writes) WHERE put
"""


def key_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value each key has held and the span of writes for which it was current, stored sorted by key."""
    snap, cmds = _inputs(spark, data_dir)
    table = VersionedTable(spark, work_dir(spark, "kv_history"))
    table.write(history.value_history(snap, cmds), sort_by=["key", "from_seq"])
    return table.read()
