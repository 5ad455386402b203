"""Sampling jobs, checked against the error bounds they promise."""

import math

import pytest

from logweave.plans import access
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_fraction_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    ids = {r[0] for r in con.sql("SELECT DISTINCT req_id FROM access_log").fetchall()}
    got = [r.req_id for r in access.sample_fraction(spark, data_dir).collect()]
    n = len(ids)
    assert len(got) == len(set(got)) and set(got) <= ids
    assert abs(len(got) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    again = sorted(r.req_id for r in access.sample_fraction(spark, data_dir).collect())
    assert again == sorted(got)


def test_hot_keys_sampled_bounds(spark, sf01):
    """At this scale the hottest key has thousands of rows, so the 10% bound holds with margin."""
    con = duck(sf01)
    total = con.sql("SELECT count(*) FROM access_log").fetchall()[0][0]
    counts = {r[0]: r[1] for r in con.sql("SELECT user_id, count(*) FROM access_log GROUP BY 1").fetchall()}
    got = {r.user_id: r.n_est for r in access.hot_keys_sampled(spark, sf01).collect()}
    for key, n in counts.items():
        if n >= 0.05 * total:
            assert key in got and abs(got[key] - n) <= 0.1 * n
    if len(counts) >= 10:
        assert all(counts[k] >= 0.001 * total for k in got)
