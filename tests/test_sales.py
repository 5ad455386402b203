"""Flash-sale and table-maintenance jobs: reference SQL, a brute-force admission replay, laws."""

import pandas as pd
import pytest

from logweave.plans import sales
from tests.oracle import assert_same, duck

CASES = [
    ("broadcast_stock_join", sales.broadcast_stock_join, sales.BROADCAST_STOCK_JOIN_SQL),
    ("request_order", sales.request_order, sales.REQUEST_ORDER_SQL),
    ("hot_item_requests", sales.hot_item_requests, sales.HOT_ITEM_REQUESTS_SQL),
    ("constraint_check", sales.constraint_check, sales.CONSTRAINT_CHECK_SQL),
    ("table_mutation", sales.table_mutation, sales.TABLE_MUTATION_SQL),
    ("table_schema_change", sales.table_schema_change, sales.TABLE_SCHEMA_CHANGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def brute_force_admission(reqs: pd.DataFrame, items: pd.DataFrame) -> dict:
    """Plain replay of every request in order, one at a time."""
    items = items.set_index("item_id")
    out = {}
    state = {}
    for r in reqs.sort_values(["item_id", "ts", "request_id"]).itertuples():
        if pd.isna(r.user_id) or pd.isna(r.qty) or r.qty < 1 or r.item_id not in items.index:
            out[r.request_id] = "invalid"
            continue
        it = items.loc[r.item_id]
        if r.ts < it.opens_at or r.ts >= it.closes_at:
            out[r.request_id] = "closed"
            continue
        remaining, taken = state.setdefault(r.item_id, [int(it.stock), {}])
        got = taken.get(r.user_id, 0)
        if not pd.isna(it.per_user_limit) and got + r.qty > it.per_user_limit:
            out[r.request_id] = "limit"
        elif r.qty > remaining:
            out[r.request_id] = "sold_out"
        else:
            out[r.request_id] = "ok"
            state[r.item_id][0] = remaining - r.qty
            taken[r.user_id] = got + r.qty
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_admission_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    reqs = con.sql("SELECT * FROM sale_requests").df()
    items = con.sql("SELECT * FROM sale_stock").df()
    want = brute_force_admission(reqs, items)
    got = {r.request_id: r.reason for r in sales.flash_sale_admission(spark, data_dir).collect()}
    assert got == want
    from logweave.operators import admission
    batch = {r.request_id: r.reason for r in admission.admit(
        spark.read.parquet(f"{data_dir}/sale_requests.parquet"),
        spark.read.parquet(f"{data_dir}/sale_stock.parquet")).collect()}
    assert batch == want
    bal = sales.stock_running_balance(spark, data_dir).toPandas()
    assert (bal["remaining"] >= 0).all()
    ok = {k for k, v in want.items() if v == "ok"}
    assert set(bal["request_id"]) == ok
    for _, g in bal.sort_values(["item_id", "ts", "request_id"]).groupby("item_id"):
        assert g["remaining"].is_monotonic_decreasing
        stock = int(items.set_index("item_id").loc[g["item_id"].iloc[0], "stock"])
        assert (stock - g["qty"].cumsum() == g["remaining"]).all()


def test_take_sample_exact_and_repeatable(spark, sf001):
    a = sorted(r.request_id for r in sales.take_sample(spark, sf001).collect())
    b = sorted(r.request_id for r in sales.take_sample(spark, sf001).collect())
    assert a == b and len(a) == 1000 and len(set(a)) == 1000


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_admission_random_sales_match_brute_force(spark, seed):
    import datetime as dt
    import random

    from logweave.operators import admission

    # Made-up sale: a few items with small stock, limits and mixed quantities, many retries.
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 3, 4, 21, 0)
    items = pd.DataFrame({
        "item_id": [1, 2, 3, 4],
        "title": ["a", "b", "c", "d"],
        "stock": [7, 3, 0, 12],
        "per_user_limit": [2, None, 1, 4],
        "opens_at": [t0] * 4,
        "closes_at": [t0 + dt.timedelta(minutes=30)] * 4,
    })
    rows = []
    for rid in range(1, 400):
        rows.append({
            "request_id": rid, "item_id": rnd.choice([1, 1, 1, 2, 3, 4, 5]),
            "user_id": rnd.choice([None] + list(range(1, 12))) if rnd.random() < 0.05 else rnd.randint(1, 12),
            "qty": rnd.choice([1, 1, 2, 3, 5, 0, -1, None]),
            "ts": t0 + dt.timedelta(seconds=rnd.randint(-120, 2000)),
        })
    reqs = pd.DataFrame(rows)
    want = brute_force_admission(reqs, items)
    r_df = spark.createDataFrame(
        [(r["request_id"], r["item_id"], r["user_id"], r["qty"], r["ts"]) for r in rows],
        "request_id long, item_id long, user_id long, qty int, ts timestamp")
    i_df = spark.createDataFrame(
        [(int(r.item_id), r.title, int(r.stock), None if pd.isna(r.per_user_limit) else int(r.per_user_limit),
          r.opens_at.to_pydatetime(), r.closes_at.to_pydatetime()) for r in items.itertuples(index=False)],
        "item_id long, title string, stock int, per_user_limit int, opens_at timestamp, closes_at timestamp")
    got = {r.request_id: r.reason for r in admission.admit(r_df, i_df).collect()}
    assert got == want
