"""Key-value state jobs against a one-command-at-a-time reference replay."""

import pytest
from pyspark.sql import functions as F

from logweave.operators import changelog
from logweave.plans import kvstore
from tests.oracle import assert_same, duck

CASES = [
    ("changelog_replay", kvstore.changelog_replay, kvstore.CHANGELOG_REPLAY_SQL),
    ("snapshot_merge", kvstore.snapshot_merge, kvstore.SNAPSHOT_MERGE_SQL),
    ("changelog_compaction", kvstore.changelog_compaction, kvstore.CHANGELOG_COMPACTION_SQL),
    ("compare_and_set", kvstore.compare_and_set, kvstore.COMPARE_AND_SET_SQL),
    ("key_lookup", kvstore.key_lookup, kvstore.KEY_LOOKUP_SQL),
    ("snapshot_restore", kvstore.snapshot_restore, kvstore.SNAPSHOT_RESTORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_compacted_log_replays_to_merge(spark, sf001):
    snap = spark.read.parquet(f"{sf001}/kv_snapshot.parquet")
    cmds = spark.read.parquet(f"{sf001}/kv_commands.parquet")
    compacted = kvstore.changelog_compaction(spark, sf001).withColumn("ts", F.current_timestamp())
    empty = snap.limit(0)
    got = changelog.replay(empty, compacted).collect()
    want = changelog.replay(snap, cmds).collect()
    assert sorted(got) == sorted(want)


def test_conditional_chains(spark):
    # Made-up command log: a chain of conditional puts, a stale one and a delete that ends a chain.
    snap = spark.createDataFrame([("k", "v0", 10, 10)], "key string, value string, seq long, last_seq long")
    cmds = spark.createDataFrame([
        (11, "k", "put", "a", 10), (12, "k", "PUT ", "b", 10), (13, "k", "put", "c", 11),
        (14, "k", "delete", None, 13), (15, "k", "put", "d", 14), (16, "j", "put", "x", None),
        (17, "j", "put", "y", 16), (18, "j", "noop", "z", 17), (19, "j", "put", "w", 17),
    ], "seq long, key string, op string, value string, if_seq long").withColumn("ts", F.current_timestamp())
    state = {r.key: (r.value, r.seq) for r in changelog.replay(snap, cmds).collect()}
    assert state == {"j": ("w", 19)}
    out = {r.seq: (r.actual, r.applied) for r in changelog.conditional_outcomes(snap, cmds).collect()}
    assert out == {11: (10, True), 12: (11, False), 13: (11, True), 14: (13, True), 15: (None, False),
                   17: (16, True), 18: (17, False), 19: (17, True)}


@pytest.mark.parametrize("step", [1, 1000])
def test_one_key_with_all_commands(spark, step):
    """A made-up log of one key, dense or sparse in seq, against applying its commands one after the other."""
    import random
    rng, state, rows, outcome = random.Random(step), None, [], {}
    for seq in range(step, 3000 * step, step):
        op = rng.choice(["put", "put", "put", "delete"])
        expected = rng.choice([None, state, state, seq - 2 * step]) if state else None
        rows.append((seq, "k", op, str(seq), expected))
        applied = expected is None or expected == state
        if expected is not None:
            outcome[seq] = (state, applied)
        if applied:
            state = seq if op == "put" else None
    commands = spark.createDataFrame(rows, "seq long, key string, op string, value string, if_seq long").withColumn("ts", F.current_timestamp())
    snapshot = spark.createDataFrame([], "key string, value string, seq long, last_seq long")
    assert [r.seq for r in changelog.replay(snapshot, commands).collect()] == ([state] if state else [])
    assert {r.seq: (r.actual, r.applied) for r in changelog.conditional_outcomes(snapshot, commands).collect()} == outcome
