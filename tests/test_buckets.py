"""Keyed tables in hash buckets: what a batch touches, and merges in any order."""

import itertools

from logweave.streaming.buckets import BucketedTable, one_per_key

COLUMNS = "k long, at int, v string"


def _table(spark, root, name=None, **options):
    return BucketedTable(spark, root, COLUMNS, ["k"], one_per_key(["k"], ["at"], **options), buckets=8, name=name)


def test_batch_replaces_only_its_buckets(spark, scratch_dir):
    table = _table(spark, scratch_dir, "keyed_rows")
    table.merge(spark.range(100).selectExpr("id as k", "1 as at", "'old' as v"))
    before = table._state()["folders"]
    table.merge(spark.createDataFrame([(5, 0, "new")], COLUMNS))
    after = table._state()["folders"]
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    for rows in (table.read(), spark.table("keyed_rows"), _table(spark, scratch_dir).read()):
        assert {r.k: r.v for r in rows.collect()} == {k: "new" if k == 5 else "old" for k in range(100)}


def test_merge_order_does_not_matter(spark, scratch_dir):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (None, 1, "n")]
    for i, order in enumerate(itertools.permutations(range(3))):
        first, last = _table(spark, f"{scratch_dir}/f{i}"), _table(spark, f"{scratch_dir}/l{i}", last=True)
        for at in order:
            batch = spark.createDataFrame([rows[at], rows[3]], COLUMNS)
            first.merge(batch), last.merge(batch)
        assert {(r.k, r.v) for r in first.read().collect()} == {(1, "a"), (None, "n")}
        assert {(r.k, r.v) for r in last.read().collect()} == {(1, "c"), (None, "n")}


def test_table_without_rows(spark, scratch_dir):
    table = _table(spark, scratch_dir, "no_rows")
    table.merge(spark.createDataFrame([], COLUMNS))
    assert table.read().count() == spark.table("no_rows").count() == 0
