"""Key-value state from a snapshot plus a command log, with conditional writes.

Commands apply per key in ``seq`` order. An unconditional ``put`` or
``delete`` always applies. A conditional command (``if_seq`` set) applies
only when the key is present and its current ``seq`` equals ``if_seq``.

Replaying key by key would put a hot key's whole history in one task. The
rules allow a parallel formulation instead:

* every valid unconditional command applies, and the state right after it is
  known exactly; it opens a *segment* of the key's history;
* inside a segment only conditional commands remain. The first one expecting
  version ``s`` is the only one that can ever apply on state ``s``, so each
  conditional command has at most one possible predecessor and one possible
  successor: the segment splits into disjoint chains;
* a chain is applied exactly when its head expects the segment's opening
  version. Heads are found by pointer jumping (a few self-joins, each halving
  the distance), with the lineage cut by ``checkpoint`` between rounds.

Segment numbers and the state before each command are computed in ranges cut
from the data, so a hot key (even one written only conditionally, which is a
single long segment) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.windows import ranged_previous, ranged_running

OPS = ("put", "delete")


def last_applied_seq(snapshot: DataFrame) -> int | None:
    """The snapshot's ``last_seq`` (one number for the whole snapshot), or None when empty."""
    return snapshot.agg(F.max("last_seq")).first()[0]


def pending_commands(commands: DataFrame, last_seq: int | None, as_of: Column | None = None,
                     through_seq: int | None = None) -> DataFrame:
    """Commands not yet in the snapshot (and up to ``as_of`` / ``through_seq``), with normalised op."""
    c = commands
    if last_seq is not None:
        c = c.where(F.col("seq") > F.lit(last_seq))
    if as_of is not None:
        c = c.where(F.col("ts") <= as_of)
    if through_seq is not None:
        c = c.where(F.col("seq") <= F.lit(through_seq))
    op = F.lower(F.trim("op"))
    return c.select("key", "seq", op.alias("_op"), "value", "if_seq") \
        .withColumn("_valid", F.col("_op").isin(*OPS)) \
        .withColumn("_put", F.col("_op") == "put")


def _pointer_jump(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Resolve each node's chain head: returns nodes with ``_head_if`` (the head's expected seq).

    ``nodes``: key, _seg, seq, _parent (null for heads), if_seq.
    """
    cur = nodes.select("key", "_seg", "seq",
                       F.col("_parent").alias("_ptr"),
                       F.when(F.col("_parent").isNull(), F.col("if_seq")).alias("_head_if"))
    for _ in range(max_rounds):
        cur = cur.checkpoint()
        if cur.where(F.col("_ptr").isNotNull()).limit(1).count() == 0:
            return cur.select("key", "_seg", "seq", "_head_if")
        m = cur.select("key", "_seg", F.col("seq").alias("_ptr"), F.col("_ptr").alias("_m_ptr"),
                       F.col("_head_if").alias("_m_head"))
        cur = (cur.join(m, ["key", "_seg", "_ptr"], "left")
               .select("key", "_seg", "seq",
                       F.when(F.col("_ptr").isNull(), None).otherwise(F.col("_m_ptr")).alias("_ptr"),
                       F.coalesce(F.col("_head_if"), F.col("_m_head")).alias("_head_if")))
    raise RuntimeError("chain resolution did not converge")


def resolve(pending: DataFrame, snapshot: DataFrame, with_before: bool = False) -> DataFrame:
    """Mark every pending command ``_applied`` (bool) and add its segment ``_seg``.

    ``with_before`` also adds ``_before``: the key's seq just before the command,
    null when absent. Only callers that report it pay for it.
    """
    uncond = (F.col("_valid") & F.col("if_seq").isNull()).cast("long")
    numbered = ranged_running(pending.withColumn("_u", uncond), ["key"], ["seq"], "_pos", {"_seg": "_u"}).drop("_pos")
    # State opening each segment: after its unconditional command, or the snapshot for segment 0.
    openers = numbered.where(F.col("_u") == 1).select(
        "key", "_seg", F.when(F.col("_put"), F.col("seq")).alias("_open_seq"))
    snap_open = snapshot.select("key", F.lit(0).cast("long").alias("_seg"), F.col("seq").alias("_open_seq"))
    openers = openers.unionByName(snap_open)

    cond = numbered.where(F.col("_valid") & F.col("if_seq").isNotNull() & (F.col("seq") > F.col("if_seq")))
    cand = cond.groupBy("key", "_seg", "if_seq").agg(F.min(F.struct("seq", "_put")).alias("_c")) \
        .select("key", "_seg", "if_seq", F.col("_c.seq").alias("seq"), F.col("_c._put").alias("_put"))
    parents = cand.where("_put").select("key", "_seg", F.col("seq").alias("if_seq"),
                                        F.col("seq").alias("_parent"))
    nodes = cand.join(parents, ["key", "_seg", "if_seq"], "left")
    heads = _pointer_jump(nodes)
    on_chain = (heads.join(openers, ["key", "_seg"])
                .where(F.col("_open_seq").isNotNull() & (F.col("_head_if") == F.col("_open_seq")))
                .select("key", "seq", F.lit(True).alias("_chain")))
    marked = numbered.join(on_chain, ["key", "seq"], "left")
    applied = (F.col("_u") == 1) | F.coalesce(F.col("_chain"), F.lit(False))
    marked = marked.withColumn("_applied", applied).drop("_chain")
    if not with_before:
        return marked.drop("_u")

    # State just before each command: last applied command earlier in the segment, else the opener.
    # A key written only conditionally is one long segment, so this is computed in ranges too.
    marked = ranged_previous(marked, ["key", "_seg"], ["seq"], F.when(F.col("_applied"), F.struct("seq", "_put")), "_prev")
    marked = marked.join(openers, ["key", "_seg"], "left")
    before = F.when(F.col("_prev").isNotNull(),
                    F.when(F.col("_prev._put"), F.col("_prev.seq"))).otherwise(F.col("_open_seq"))
    return marked.withColumn("_before", before).drop("_prev", "_open_seq", "_u")


def final_state(resolved: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Present keys after all commands: key, value, seq."""
    last = resolved.where("_applied").groupBy("key").agg(
        F.max(F.struct("seq", "_put", "value")).alias("_l"))
    snap = snapshot.select("key", F.col("value").alias("_sv"), F.col("seq").alias("_ss"))
    j = snap.join(last, "key", "full")
    present = F.when(F.col("_l").isNull(), F.col("_ss").isNotNull()).otherwise(F.col("_l._put"))
    value = F.when(F.col("_l").isNull(), F.col("_sv")).otherwise(F.col("_l.value"))
    seq = F.when(F.col("_l").isNull(), F.col("_ss")).otherwise(F.col("_l.seq"))
    return j.where(present).select("key", value.alias("value"), seq.cast("long").alias("seq"))


def replay(snapshot: DataFrame, commands: DataFrame, as_of: Column | None = None,
           through_seq: int | None = None) -> DataFrame:
    """State from ``snapshot`` plus its pending commands (optionally up to a time or seq)."""
    last_seq = last_applied_seq(snapshot)
    pending = pending_commands(commands, last_seq, as_of, through_seq)
    return final_state(resolve(pending, snapshot), snapshot)


def conditional_outcomes(snapshot: DataFrame, commands: DataFrame) -> DataFrame:
    """Per conditional command: expected and actual version, and whether it applied."""
    pending = pending_commands(commands, last_applied_seq(snapshot))
    r = resolve(pending, snapshot, with_before=True)
    return r.where(F.col("if_seq").isNotNull()).select(
        "seq", "key", F.col("if_seq").alias("expected"), F.col("_before").alias("actual"),
        (F.col("_applied") & F.col("_valid")).alias("applied"))


def compact(snapshot: DataFrame, commands: DataFrame, cutoff: Column) -> DataFrame:
    """The command log with everything up to the last pre-cutoff command folded into puts.

    ``C`` is the greatest pending seq with ``ts < cutoff``. The state through
    ``C`` becomes one ``put`` per live key; commands after ``C`` are kept as
    they are. Deletes at or before ``C`` disappear.
    """
    last_seq = last_applied_seq(snapshot)
    pend = commands if last_seq is None else commands.where(F.col("seq") > F.lit(last_seq))
    c = pend.where(F.col("ts") < cutoff).agg(F.max("seq")).first()[0]
    if c is None:
        c = last_seq
    state = replay(snapshot, commands, through_seq=c) if c is not None else snapshot.select(
        "key", "value", "seq")
    folded = state.select("key", "seq", F.lit("put").alias("op"), "value",
                          F.lit(None).cast("long").alias("if_seq"))
    tail = commands if c is None else commands.where(F.col("seq") > F.lit(c))
    return folded.unionByName(tail.select("key", "seq", "op", "value", "if_seq"))
