"""Access-log jobs against their reference SQL on DuckDB."""

import pytest

from logweave.plans import access
from tests.oracle import assert_same, duck

CASES = [
    ("hot_keys", access.hot_keys, access.HOT_KEYS_SQL),
    ("skew_report", access.skew_report, access.SKEW_REPORT_SQL),
    ("salted_user_totals", access.salted_user_totals, access.USER_TOTALS_SQL),
    ("isolated_user_totals", access.isolated_user_totals, access.USER_TOTALS_SQL),
    ("drop_invalid_keys", access.drop_invalid_keys, access.DROP_INVALID_KEYS_SQL),
    ("status_counts", access.status_counts, access.STATUS_COUNTS_SQL),
    ("host_bytes", access.host_bytes, access.HOST_BYTES_SQL),
    ("host_latency_mean", access.host_latency_mean, access.HOST_LATENCY_MEAN_SQL),
    ("user_activity_span", access.user_activity_span, access.USER_ACTIVITY_SPAN_SQL),
    ("user_request_lists", access.user_request_lists, access.USER_REQUEST_LISTS_SQL),
    ("distinct_user_agents", access.distinct_user_agents, access.DISTINCT_USER_AGENTS_SQL),
    ("global_totals", access.global_totals, access.GLOBAL_TOTALS_SQL),
    ("skew_join_profiles", access.skew_join_profiles, access.SKEW_JOIN_PROFILES_SQL),
    ("profile_left_join", access.profile_left_join, access.PROFILE_LEFT_JOIN_SQL),
    ("user_cogroup", access.user_cogroup, access.USER_COGROUP_SQL),
    ("unknown_users", access.unknown_users, access.UNKNOWN_USERS_SQL),
    ("running_user_bytes", access.running_user_bytes, access.RUNNING_USER_BYTES_SQL),
    ("top_responses", access.top_responses, access.TOP_RESPONSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,operator", [(access.profile_join_shuffle_hash, "ShuffledHashJoin"),
                                          (access.profile_join_sort_merge, "SortMergeJoin"),
                                          (access.skew_join_profiles, "BroadcastHashJoin")])
def test_join_strategies(spark, sf001, job, operator):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert operator in df._jdf.queryExecution().executedPlan().toString()
    assert_same(df, duck(sf001), access.SKEW_JOIN_PROFILES_SQL)


def test_profile_left_join_large_profile_path(spark, sf001, monkeypatch):
    from logweave.operators import joins
    monkeypatch.setattr(joins, "fits_broadcast", lambda df, max_bytes=0: False)
    assert_same(access.profile_left_join(spark, sf001), duck(sf001), access.PROFILE_LEFT_JOIN_SQL)


def test_broadcast_is_decided_by_bytes(spark):
    from logweave.operators import joins
    few_long = spark.range(100).selectExpr("id", "repeat('x', 10000) as text", "array(id) as ids")
    assert not joins.fits_broadcast(few_long, 900_000) and joins.fits_broadcast(few_long, 1_100_000)
    assert joins.fits_broadcast(few_long.limit(0), 0)
