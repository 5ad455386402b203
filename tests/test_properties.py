"""Property tests: the parallel forms agree with their plain single-window or single-step forms."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators import skew
from logweave.operators.windows import blocked_last_before, blocked_previous, blocked_running

# Made-up rows for the tests: small keys (including null), small orders that collide, and values.
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 40), st.integers(0, 10**6),
                          st.one_of(st.none(), st.integers(-5, 50))),
                min_size=1, max_size=60, unique_by=lambda r: r[2])
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _by_id(row):
    return row[0]


def _df(spark, rows):
    return spark.createDataFrame(rows, "k int, t int, id long, v int")


@SETTINGS
@given(rows=ROWS, width=st.integers(1, 15))
def test_blocked_running_equals_window(spark, rows, width):
    df = _df(spark, rows)
    got = blocked_running(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / width),
                          position_col="pos", sum_of=F.col("v"), sum_col="run")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("pos", F.row_number().over(w)).withColumn(
        "run", F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.select("id", "pos", "run").collect()) == sorted(want.select("id", "pos", "run").collect())


@SETTINGS
@given(rows=ROWS, width=st.integers(1, 15))
def test_blocked_previous_and_last_before_equal_window(spark, rows, width):
    df = _df(spark, rows).dropDuplicates(["k", "t"])
    block = F.floor(F.col("t") / width)
    got = blocked_previous(df, ["k"], "t", block, "prev")
    want = df.withColumn("prev", F.lag("t").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(got.select("id", "prev").collect(), key=_by_id) == \
        sorted(want.select("id", "prev").collect(), key=_by_id)
    cond = F.when(F.col("v") > 20, F.struct("t", "v"))
    got2 = blocked_last_before(df, ["k"], "t", block, cond, "last")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want2 = df.withColumn("last", F.max(cond).over(w))
    assert sorted(got2.select("id", "last").collect(), key=_by_id) == \
        sorted(want2.select("id", "last").collect(), key=_by_id)


@SETTINGS
@given(rows=ROWS, salts=st.integers(1, 9), hot=st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=3))
def test_salted_and_isolated_totals_equal_plain(spark, rows, salts, hot):
    df = spark.createDataFrame([(r[0], r[2], r[3], float(r[1]) if r[1] % 3 else None, f"h{r[1] % 4}")
                                for r in rows], "user_id int, req_id long, bytes int, latency_ms double, host string")
    def order(rs):
        return sorted(rs, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))

    plain = order(skew.request_totals(df, "user_id").collect())

    def close(a, b):
        return all(x == y or (isinstance(x, float) and abs(x - y) < 1e-9) for x, y in zip(a, b))

    for got in (skew.salted_request_totals(df, "user_id", salts=salts).collect(),
                skew.isolated_request_totals(df, "user_id", hot, salts=salts).collect()):
        got = order(got)
        assert len(got) == len(plain) and all(close(a, b) for a, b in zip(got, plain))
