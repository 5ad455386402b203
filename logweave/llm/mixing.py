"""Mixing sources to target weights by entropy balancing.

Every source gets a target in words. Among all document rates between 0 and 2 that
meet it, the one closest in entropy to taking each document once tilts the odds
exponentially in the document's size: rate = 2 / (1 + exp(-theta * size)). The dual
problem is convex with one theta for each source; Newton steps, each one
aggregation over the counts of documents by source and size, solve it. The rates
are then rounded to whole copies so that every source stays near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.windows import ranged_running
from logweave.sources.tables import load
from logweave.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
UNIT = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Targets for every source of ``sizes`` (source, size): source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` of all words by them. No target exceeds twice its source's size; what
    is cut off is shared again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("_null", F.col("source").isNull())
    ranked = ranged_running(totals, [], ["_null", "source"], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = staged(ranked.select("source", "source_size", weight.alias("weight"),
                                  (F.col("source_size") * MOST_COPIES).cast("double").alias("cap")), "mix-sources")
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("cap")
        count, fixed, free = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        if count == capped or not free:
            break
        capped, level = count, (share * words - (fixed or 0.0)) / free
    target = F.least(F.col("cap"), F.col("weight") * level) if words else F.lit(0.0)
    return ranked.select("source", "source_size", target.alias("target"))


def _rate(theta: Column, size: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-theta * size))


def tilts(counts: DataFrame, targets: DataFrame, tolerance: float = 1e-7, most_steps: int = 60) -> DataFrame:
    """Add to ``targets`` the theta that makes the expected words of each source meet its target.

    ``counts`` has source, size and n (documents of that size). A Newton step that
    leaves the interval known to hold the solution is replaced by halving it. A
    source that must be taken twice as a whole has a null theta.
    """
    open_ended = F.col("target") < F.col("source_size") * MOST_COPIES * (1 - 1e-12)
    scale = F.lit(100.0) * F.lit(1.0)
    state = staged(targets.select("source", "source_size", "target", F.when(open_ended, F.lit(0.0)).alias("theta"),
                                  (-scale).alias("low"), scale.alias("high")), "mix-tilts")
    for _ in range(most_steps):
        sized = counts.join(state.where("theta is not null").select(F.col("source").alias("_s"), "theta"),
                            F.col("source").eqNullSafe(F.col("_s")))
        rate, mass = _rate(F.col("theta"), F.col("size")), F.col("size") * F.col("n")
        sums = sized.groupBy("_s").agg(
            F.sum(rate * mass).alias("words"),
            F.sum(rate * (1 - rate / MOST_COPIES) * mass * F.col("size")).alias("slope"))
        gap = F.col("words") - F.col("target")
        low = F.when(gap < 0, F.col("theta")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("theta")).otherwise(F.col("high"))
        newton = F.col("theta") - F.try_divide(gap, F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        joined = (state.join(sums, F.col("source").eqNullSafe(F.col("_s")), "left")
                  .withColumn("off", F.abs(gap) / F.greatest("target", F.lit(1.0)))
                  .withColumn("low", F.coalesce(low, "low")).withColumn("high", F.coalesce(high, "high")))
        step = F.when(F.col("off") <= tolerance, F.col("theta")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = staged(joined.select("source", "source_size", "target",
                                     F.when(F.col("theta").isNotNull(), step).alias("theta"), "low", "high", "off"), "mix-tilts")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("source", "source_size", "target", F.round("theta", 12).alias("theta"))


def _even_out(chosen: DataFrame) -> DataFrame:
    """Add or drop one copy of the smallest documents of a source while that brings it nearer to its target."""
    taken = chosen.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("_words"))
    gap = F.col("target") - F.col("_words")
    rows = chosen.join(taken.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    rows = rows.withColumn("_gap", gap).drop("_words")
    free = F.when(F.col("_gap") > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
    rows = rows.withColumn("_move", F.when(free, F.col("size")).otherwise(0))
    rows = ranged_running(rows, ["source"], ["size", "mixed", "doc_id"], "_at", {"_moved": "_move"})
    use = (F.col("_move") > 0) & (F.col("_moved") - F.col("_move") / 2 <= F.abs("_gap"))
    step = F.when(use, F.signum("_gap").cast("long")).otherwise(0)
    return rows.withColumn("copies", F.col("copies") + step).drop("_gap", "_move", "_moved", "_at")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Choose how often each row of ``docs`` (doc_id, text, source; others are ignored) enters the mix.

    Returns doc_id, size (words; null text: 0), source_size, target (of its source),
    taken (copies times size), copies (0 to 2) and row_key (a hash of doc_id and
    text). A null source is a source of its own. Documents without words are
    taken once. The same rows give the same mix.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text").alias("row_key"))
    sizes = staged(sizes.withColumn("mixed", F.xxhash64(F.lit("mix"), "row_key")), "mix-sizes")
    counts = staged(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    targets = tilts(counts, source_targets(sizes, weights, share))
    rows = sizes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("theta").isNull(), float(MOST_COPIES)).otherwise(_rate(F.col("theta"), F.col("size")))
    rows = rows.withColumn("_units", F.round(rate * UNIT).cast("long"))
    rows = ranged_running(rows, ["source"], ["size", "mixed", "doc_id"], "_at", {"_upto": "_units"})
    reached = lambda units: F.floor((units + UNIT // 2) / F.lit(UNIT))
    chosen = rows.withColumn("copies", (reached(F.col("_upto")) - reached(F.col("_upto") - F.col("_units"))).cast("long"))
    chosen = _even_out(chosen.drop("_at", "_upto", "_units", "theta"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                         "copies", "row_key")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Columns stay as they are."""
    copies = mix_sources(docs).groupBy("row_key").agg(F.sum("copies").alias("_copies"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_row_key"])
    many = keyed.join(copies.where("_copies > 0").withColumnRenamed("row_key", "_row_key"), "_row_key")
    return many.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole documents table."""
    return mix_sources(load(spark, data_dir, "documents", ["doc_id", "text", "source"]))
