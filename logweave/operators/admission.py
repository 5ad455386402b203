"""First-come, first-served admission against stock and per-user limits.

Requests of an item are decided in (ts, request_id) order: a request is
rejected for ``limit`` when the user's admitted quantity plus its own would
pass the per-user limit, else for ``sold_out`` when its quantity exceeds the
remaining stock, else admitted. Rejected requests take nothing.

The rule reads as a sequential scan per item, and one item may draw a third
of all requests. It is decided in parallel instead, exactly:

* While the remaining stock is at least the largest quantity ``Q`` of any
  request, stock cannot reject anything, so each user's requests for an item
  follow their own limit greedily, independently of other users.
* A user's greedy is itself a prefix (every request fits while the running
  quantity stays within the limit) followed by at most ``Q - 1`` further
  admissions, since the capacity left after the first misfit is below ``Q``.
* The item's stock-free admissions are exact up to the first request that the
  stock could reject (running admitted quantity plus its own above the
  stock). From there on at most ``Q - 1`` admissions remain.

Each "at most ``Q - 1``" tail is resolved by rounds of one aggregation each
(the first request that fits the current state), so the work is a handful of
shuffles over all requests, never a loop over one item's requests in one task.
Running sums are computed in ranges cut from the data (``operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import broadcast_join
from logweave.operators.windows import ranged_running
from logweave.session import checkpoint_root


def row_reason(stock_known: Column) -> Column:
    """'invalid' or 'closed' when decidable from the row alone, else null."""
    invalid = (F.col("user_id").isNull() | F.col("qty").isNull() | (F.col("qty") < 1) | ~stock_known)
    closed = (F.col("ts") < F.col("opens_at")) | (F.col("ts") >= F.col("closes_at"))
    return F.when(invalid, "invalid").when(closed, "closed")


def _first_fit_rounds(cands: DataFrame, state: DataFrame, keys: list[str], pos: str,
                      fits: Column, updates: dict[str, Column], rounds: int) -> DataFrame:
    """Admissions among ``cands`` made one at a time per key, at most ``rounds`` times.

    ``state`` holds per key the columns used by ``fits`` and ``updates`` plus
    ``_last`` (position after which to look). Each round takes, per key, the
    first candidate after ``_last`` that ``fits`` the state, admits it, and
    applies ``updates``. Returns the admitted rows (request_id, keys, pos).
    """
    admitted = None
    for _ in range(max(0, rounds)):
        joined = cands.join(state, keys).where((F.col(pos) > F.col("_last")) & fits)
        pick = joined.groupBy(*keys).agg(F.min(F.struct(pos, "request_id", "qty")).alias("_p")).select(
            *keys, F.col("_p").getField(pos).alias(pos), F.col("_p.request_id").alias("request_id"),
            F.col("_p.qty").alias("_qty")).checkpoint()
        if pick.limit(1).count() == 0:
            break
        admitted = pick if admitted is None else admitted.unionByName(pick)
        moved = state.join(pick, keys).select(
            *keys, *[expr.alias(name) for name, expr in updates.items()], F.col(pos).alias("_last"))
        state = moved.checkpoint()
    return admitted


def _decide(el: DataFrame) -> DataFrame:
    """Reasons ('ok', 'limit', 'sold_out') for eligible requests, without a per-item loop."""
    checkpoint_root(el.sparkSession)
    order = ["ts", "request_id"]
    el = ranged_running(el, ["item_id"], order, "pos")
    el = ranged_running(el, ["item_id", "user_id"], order, "upos", {"ucum": "qty"}).checkpoint()
    q_max = el.agg(F.max("qty")).first()[0] or 0

    # Per user and item, with no stock constraint: the fitting prefix, then a few first-fit rounds.
    lim = F.col("lim")
    misfit = el.where(lim.isNotNull() & (F.col("ucum") > lim)).groupBy("item_id", "user_id").agg(
        F.min(F.struct("upos", "ucum", "qty")).alias("_m")).select(
        "item_id", "user_id", F.col("_m.upos").alias("_bad"),
        (F.col("_m.ucum") - F.col("_m.qty")).alias("_taken_at_bad"))
    el = el.join(misfit, ["item_id", "user_id"], "left")
    in_prefix = F.col("_bad").isNull() | (F.col("upos") < F.col("_bad"))
    user_state = el.where(F.col("upos") == F.col("_bad")).select(
        "item_id", "user_id", (F.col("lim") - F.col("_taken_at_bad")).alias("_cap"), F.col("_bad").alias("_last"))
    late = el.where(~in_prefix).select("request_id", "item_id", "user_id", "upos", "qty")
    extra = _first_fit_rounds(late, user_state, ["item_id", "user_id"], "upos",
                              F.col("qty") <= F.col("_cap"), {"_cap": F.col("_cap") - F.col("_qty")},
                              q_max - 1)
    el = el.withColumn("_prefix", in_prefix)
    if extra is not None:
        el = el.join(extra.select("request_id", F.lit(True).alias("_extra")), "request_id", "left")
    else:
        el = el.withColumn("_extra", F.lit(None).cast("boolean"))
    el = el.withColumn("tent", F.col("_prefix") | F.coalesce("_extra", F.lit(False)))

    # Per item: stock-free decisions hold until the first request the stock could reject.
    el = el.withColumn("_tent_qty", F.when(F.col("tent"), F.col("qty")).otherwise(0))
    el = ranged_running(el, ["item_id"], order, "_pos2", {"icum": "_tent_qty"}).drop("_pos2", "_tent_qty")
    risky = el.where(F.col("tent") & (F.col("icum") > F.col("stock"))).groupBy("item_id").agg(
        F.min(F.struct("pos", "icum", "qty")).alias("_r")).select(
        "item_id", F.col("_r.pos").alias("_star"), (F.col("_r.icum") - F.col("_r.qty")).alias("_used"))
    risky = risky.checkpoint()
    el = broadcast_join(el, risky, "item_id", "left").checkpoint()
    before = F.col("_star").isNull() | (F.col("pos") < F.col("_star"))

    after = el.where(~before)
    taken_before = el.where(before & F.col("tent") & F.col("_star").isNotNull()).groupBy(
        "item_id", "user_id").agg(F.sum("qty").alias("_a"))
    after_users = after.select("item_id", "user_id").distinct().join(taken_before, ["item_id", "user_id"], "left") \
        .select("item_id", "user_id", F.coalesce("_a", F.lit(0)).cast("long").alias("_a0"))
    cands = after.select("request_id", "item_id", "user_id", "pos", "qty", "lim") \
        .join(after_users, ["item_id", "user_id"])
    item_state = risky.join(el.select("item_id", "stock").distinct(), "item_id").select(
        "item_id", (F.col("stock") - F.col("_used")).alias("_rem"), (F.col("_star") - 1).alias("_last"))

    # Rounds over the item's tail: the first request that fits both the stock and its user's limit.
    admitted2 = None
    state = item_state.checkpoint()
    gained = None  # per (item, user): quantity admitted in the tail so far
    for _ in range(max(0, q_max - 1)):
        c = cands if gained is None else cands.join(gained, ["item_id", "user_id"], "left")
        a_now = F.col("_a0") + (F.coalesce(F.col("_g"), F.lit(0)) if gained is not None else F.lit(0))
        ok = (F.col("qty") <= F.col("_rem")) & (F.col("lim").isNull() | (a_now + F.col("qty") <= F.col("lim")))
        joined = c.join(state, "item_id").where((F.col("pos") > F.col("_last")) & ok)
        pick = joined.groupBy("item_id").agg(F.min(F.struct("pos", "request_id", "qty", "user_id")).alias("_p")) \
            .select("item_id", F.col("_p.pos").alias("pos"), F.col("_p.request_id").alias("request_id"),
                    F.col("_p.qty").alias("_qty"), F.col("_p.user_id").alias("user_id")).checkpoint()
        if pick.limit(1).count() == 0:
            break
        admitted2 = pick if admitted2 is None else admitted2.unionByName(pick).checkpoint()
        gained = admitted2.groupBy("item_id", "user_id").agg(F.sum("_qty").alias("_g")).checkpoint()
        state = state.join(pick, "item_id").select(
            "item_id", (F.col("_rem") - F.col("_qty")).alias("_rem"), F.col("pos").alias("_last")).checkpoint()

    # Reasons in the tail: the state just before each request, from the few tail admissions.
    tail = cands.join(item_state.select("item_id", F.col("_rem").alias("_rem0")), "item_id")
    if admitted2 is not None:
        # Fewer than Q rows per item.
        adm = admitted2.select("item_id", F.col("pos").alias("_apos"), F.col("_qty").alias("_aq"),
                               F.col("user_id").alias("_au"), F.col("request_id").alias("_aid"))
        prior = tail.join(adm, (tail["item_id"] == adm["item_id"]) & (adm["_apos"] < tail["pos"]), "left") \
            .drop(adm["item_id"])
        tail = prior.groupBy("request_id", "item_id", "user_id", "pos", "qty", "lim", "_a0", "_rem0").agg(
            F.coalesce(F.sum("_aq"), F.lit(0)).alias("_used_tail"),
            F.coalesce(F.sum(F.when(F.col("_au") == F.col("user_id"), F.col("_aq"))), F.lit(0)).alias("_mine"))
        tail = tail.join(admitted2.select("request_id", F.lit(True).alias("_ok")), "request_id", "left")
    else:
        tail = tail.withColumn("_used_tail", F.lit(0)).withColumn("_mine", F.lit(0)) \
            .withColumn("_ok", F.lit(None).cast("boolean"))
    tail_reason = (F.when(F.coalesce("_ok", F.lit(False)), "ok")
                   .when(F.col("lim").isNotNull() & (F.col("_a0") + F.col("_mine") + F.col("qty") > F.col("lim")),
                         "limit")
                   .otherwise("sold_out"))
    decided_tail = tail.select("request_id", tail_reason.alias("reason"))
    decided_head = el.where(before).select(
        "request_id", F.when(F.col("tent"), "ok").otherwise("limit").alias("reason"))
    return decided_head.unionByName(decided_tail)


def admit(requests: DataFrame, items: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """One row per request: request_id, item_id, user_id, admitted, reason.

    ``taken`` (item_id, user_id, taken) is what users have got before; it lowers the stock and their limits.
    """
    item_cols = items.select("item_id", "stock", "per_user_limit", "opens_at", "closes_at",
                             F.lit(True).alias("_known"))
    j = broadcast_join(requests, item_cols, "item_id", "left")
    j = j.withColumn("_row_reason", row_reason(F.coalesce("_known", F.lit(False))))
    el = j.where(F.col("_row_reason").isNull()).select(
        "request_id", "item_id", "user_id", "qty", "ts", "stock", F.col("per_user_limit").alias("lim"))
    if taken is not None:
        sold = taken.groupBy("item_id").agg(F.sum("taken").alias("_sold"))
        el = (broadcast_join(el, sold, "item_id", "left").join(taken, ["item_id", "user_id"], "left")
              .withColumn("stock", F.col("stock") - F.coalesce("_sold", F.lit(0))).withColumn("lim", F.col("lim") - F.coalesce("taken", F.lit(0)))
              .drop("_sold", "taken"))
    out = j.join(_decide(el), "request_id", "left")
    reason = F.coalesce("_row_reason", "reason")
    return out.select("request_id", "item_id", "user_id", (reason == "ok").alias("admitted"),
                      reason.alias("reason"))
