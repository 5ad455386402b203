"""Personal data in texts: fixed forms first, then what stands where such data stands.

Four forms are found by pattern: e-mail addresses, IP addresses, card numbers and
phone numbers. They are the seeds of a search for identifiers in other forms, such as
a phone number without its country code. The word before an identifier is the lexical
pattern: a word like ``tel:`` that rarely introduces anything but identifiers is
reliable. Patterns and the values they introduce form a graph. In every pass reliable
patterns accept new values, and accepted values support further patterns, until a pass adds nothing.

A pattern's reliability counts every occurrence of its word in all texts, so ordinary
words that happen to precede a number never qualify.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.sources.tables import load
from logweave.staging import staged

KINDS = ("email", "ip", "card", "phone")
LEAST_VALUES = 3
RELIABLE = 0.6

# A match begins at the edge of a run of its characters or where the last match ended:
# a later begin in the same run cannot succeed where the first one failed. Possessive
# quantifiers give the same matches as greedy ones here, in linear time and without recursion.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with three digits in a row, five digits or an at sign, or a number that has five digits
# together with the numbers after it; and the numbers that follow directly.
_OPENING = r"""["'(\[<{+]*+"""
CANDIDATE = (r"(?<!\S)(?=\S*(?:[0-9]{3}|@|[\[(]at[\])])|(?:[^\s0-9]*+[0-9]){5}"
             rf"|(?={_OPENING}[0-9][0-9()/.-]*+\x20)(?:[^\s0-9]*+(?:\x20[(]?)?+[0-9]){{5}})\S++(?:\x20(?=[(]?[0-9])\S++)*+")
# A bracket around the first digits of a longer number belongs to the number.
_WRAPPING = r"""(?:["'\[<{]|[(](?![0-9]+[)][\x20-]?[0-9]))*"""
_CLOSING = r"""[\])"'>}.,;:!?]+$"""


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    count = F.char_length(digits)
    small = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
    return (F.when(kind == "ip", found.rlike(small))
            .when(kind == "card", F.when(count.between(12, 19), F.expr("luhn_check(regexp_replace(found, '[^0-9]', ''))")).otherwise(False))
            .when(kind == "phone", count.between(9, 15)).otherwise(True))


def _matches(texts: DataFrame, forms: dict[str, str]) -> DataFrame:
    """(row_key, kind, found, start, before) for every match of every form in ``texts`` (row_key, text).

    The texts between the matches of a form are as many as the matches, plus one, so
    positions are running sums of lengths. ``before`` is the word before the match.
    """
    may_hold = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    per_kind = []
    for kind, form in forms.items():
        found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
        per_kind.append(F.struct(F.lit(kind).alias("kind"), (F.when(may_hold[kind], found) if kind in may_hold else found).alias("found")))
    cut = reduce(lambda tail, item: F.when(F.col("m.kind") == item[0], F.split("text", item[1], -1)).otherwise(tail),
                 forms.items(), F.lit(None).cast("array<string>"))
    hits = (texts.select("row_key", "text", F.explode(F.array(*per_kind)).alias("m")).where(F.size("m.found") > 0)
            .select("row_key", "m.kind", "m.found", cut.alias("between")))
    pieces = hits.select("row_key", "kind", F.posexplode(F.transform("found", lambda f, i: F.struct(
        f.alias("found"), F.char_length(F.get("between", i)).alias("gap"),
        F.lower(F.regexp_extract(F.substring(F.get("between", i), -64, 64), r"(\S+)\s*$", 1)).alias("before")))).alias("i", "m"))
    pieces = pieces.select("row_key", "kind", "i", "m.*").dropDuplicates(["row_key", "kind", "i"])
    upto = Window.partitionBy("row_key", "kind").orderBy("i")
    start = F.sum(F.col("gap") + F.char_length("found")).over(upto) - F.char_length("found")
    return pieces.select("row_key", "kind", "found", start.cast("long").alias("start"), "before")


def base_spans(texts: DataFrame) -> DataFrame:
    """The valid matches of the four forms in ``texts`` (row_key, text): row_key, kind, start, end, found, before."""
    found = _matches(texts, FORMS).where(_valid(F.col("kind"), F.col("found")))
    return found.withColumn("end", F.col("start") + F.char_length("found"))


def candidate_spans(texts: DataFrame) -> DataFrame:
    """Whatever looks like an identifier of any form; same columns as :func:`base_spans` but for the kind."""
    found = _matches(texts, {"candidate": CANDIDATE}).drop("kind")
    lead = F.char_length(F.regexp_extract("found", "^" + _WRAPPING, 0))
    bare = F.regexp_replace(F.regexp_replace("found", "^" + _WRAPPING, ""), _CLOSING, "")
    return (found.withColumn("start", F.col("start") + lead).withColumn("found", bare).where(F.col("found") != "")
            .withColumn("end", F.col("start") + F.char_length("found")))


def reliable_words(texts: DataFrame, seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score the words before identifiers: (before, kind, reliability) of those that are reliable.

    ``seeds`` has before, found and kind, ``candidates`` before and found.
    """
    edges = staged(candidates.where("before <> ''").groupBy("before", "found").agg(F.count(F.lit(1)).alias("n")), "pii-edges")
    known = staged(seeds.where("before <> ''").groupBy("before", "kind", "found").agg(F.count(F.lit(1)).alias("n")), "pii-known")
    # Words before fewer values than this can never qualify, so only the others are counted in all texts.
    values = known.select("before", "found").union(edges.select("before", "found")).distinct()
    usable = values.groupBy("before").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= LEAST_VALUES).select("before")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before")).groupBy("before").agg(F.count(F.lit(1)).alias("total"))
    totals = staged(words.join(usable, "before"), "pii-words")
    while True:
        support = known.groupBy("before", "kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"))
        scored = (support.where(F.col("values") >= LEAST_VALUES).join(totals, "before")
                  .withColumn("reliability", F.least(F.lit(1.0), F.col("n") / F.col("total"))))
        best = F.max(F.struct("reliability", "kind")).alias("best")
        reliable = staged(scored.where(F.col("reliability") >= RELIABLE).groupBy("before").agg(best)
                          .select("before", "best.kind", "best.reliability"), "pii-patterns")
        # A value is as sure as the best word that introduces it; it then supports all its other words.
        accepted = (edges.join(reliable, "before").groupBy("found").agg(F.max(F.struct("reliability", "kind")).alias("best"))
                    .select("found", "best.kind"))
        grown = known.union(edges.join(accepted, "found").select("before", "kind", "found", "n"))
        grown = staged(grown.groupBy("before", "kind", "found").agg(F.max("n").alias("n")), "pii-known")
        # The known values only grow, so this ends.
        if grown.count() == known.count():
            return reliable
        known = grown


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every row of ``docs`` (doc_id, text; others are ignored).

    Returns doc_id, the number of matches of each fixed form (n_email, n_ip, n_card,
    n_phone), base_sha256 (of these matches as ``kind:start:end``, joined by commas),
    spans (the same list with the identifiers found by context, which overlap no fixed
    form) and row_key. Positions count characters, ends are exclusive. A null text
    counts as empty; repeated rows have equal results.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    texts = docs.select("row_key", "text")
    base = staged(base_spans(texts), "pii-base")
    others = staged(candidate_spans(texts).alias("c").join(
        base.alias("b"), (F.col("c.row_key") == F.col("b.row_key")) & (F.col("c.start") < F.col("b.end"))
        & (F.col("b.start") < F.col("c.end")), "left_anti"), "pii-candidates")
    words = reliable_words(texts, base, others)
    added = others.join(words, "before").select("row_key", "kind", "start", "end", F.lit(False).alias("base"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = base.select("row_key", "kind", "start", "end", F.lit(True).alias("base")).union(added)
    entry = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    count = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    listed = spans.groupBy("row_key").agg(*count, F.sort_array(F.collect_list(F.when(F.col("base"), entry))).alias("sure"),
                                          F.sort_array(F.collect_list(entry)).alias("all"))
    listed = listed.select("row_key", *[f"n_{k}" for k in KINDS], F.array_join("sure.span", ",").alias("sure"),
                           F.array_join("all.span", ",").alias("spans"))
    return (docs.select("doc_id", "row_key").join(listed, "row_key", "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
                    F.sha2(F.coalesce("sure", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"), "row_key"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return find_personal_data(load(spark, data_dir, "documents", ["doc_id", "text"]))
