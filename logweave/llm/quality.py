"""Document quality by hierarchical empirical Bayes.

A logistic classifier reads each whole text and gives its evidence. Where a document
comes from is evidence too: the share of good documents of its host and of its
section of the host. Sites with few documents say little, so a section's share is
drawn toward its host's and a host's toward the share of all documents. How strongly
follows from the data: the less hosts differ beyond chance, the more they are drawn
together. A document's own score is left out of its site's share.

The classifier is fitted on at most about ``SAMPLE_DOCS`` labelled documents and
``FEATURES`` features; everything else covers all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.letters import gram_hashes, letter_words, whole_word_hashes
from logweave.llm.words import hash_runs, slices, text_bytes, word_starts
from logweave.sources.tables import load
from logweave.staging import staged

SAMPLE_DOCS = 10_000
FEATURES = 1024
SLOT_BITS = 18
PREFIX = 5
ACCEPT = 0.5

_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b" \t\n\v\f\r.,;:'\"?()-"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def word_slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, feature slot) of the words and word beginnings that occur, in pieces; repeats only between pieces."""
    for owner, codes, begins in letter_words(texts):
        prefixes = gram_hashes(np.append(codes, np.zeros(PREFIX, np.uint32)), PREFIX)[begins]
        slots = np.concatenate([whole_word_hashes(codes, begins), prefixes]) >> np.uint64(64 - SLOT_BITS)
        pairs = np.unique((np.tile(owner, 2).astype(np.int64) << SLOT_BITS) | slots.astype(np.int64))
        yield pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def shape(texts: pa.Array) -> np.ndarray:
    """For every text: share of symbols, share of capitals, share of words that repeat the one before, and whether it has words."""
    data, offsets = text_bytes(texts)
    begins, firsts = word_starts(data, offsets)
    hashes = hash_runs(data, begins)
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[:len(hashes) + 1]
    count = np.diff(firsts)

    def share(mask: np.ndarray) -> np.ndarray:
        filled = np.flatnonzero(np.diff(offsets))
        counts = np.zeros(len(offsets) - 1)
        if len(filled):
            counts[filled] = np.add.reduceat(mask, offsets[filled], dtype=np.int64)
        return counts / np.maximum(np.diff(offsets), 1)

    repeats = (again[firsts[1:]] - again[np.minimum(firsts[:-1] + 1, firsts[1:])]) / np.maximum(count, 1)
    return np.stack([share(~_PLAIN[data]), share(_UPPER[data]), repeats, count > 0], axis=1).astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        slots = [[] for _ in range(batch.num_rows)]
        for owner, found in word_slots(batch.column("text")):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            for i, part in zip(owner[first], np.split(found, first[1:])):
                slots[i].append(part)
        joined = [np.unique(np.concatenate(s)) if s else np.zeros(0, np.int64) for s in slots]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("good"), pa.array(joined, pa.list_(pa.int64())),
             pa.array(list(shape(batch.column("text"))), pa.list_(pa.float32()))], ["doc_id", "good", "slots", "shape"])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights of a ridge logistic regression by accelerated gradient descent, classes weighing the same."""
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())).astype(np.float32)
    rate = 4 / float((balance * (x * x).sum(axis=1)).sum())
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        wrong = 1 / (1 + np.exp(-(x @ ahead))) - (y > 0)
        moved = ahead - rate * ((balance * wrong) @ x + ridge * ahead)
        ahead = moved + t / (t + 3) * (moved - weights)
        weights = moved
    return weights


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Weights by feature slot, and weights of the text's shape with the constant last.

    ``labels`` (doc_id, quality, toxic) calls a document good when quality is 1 and it is
    not toxic. Without labels of both kinds all weights are zero.
    """
    marks = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good")))
    share = min(1.0, sample_docs / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About sample_docs rows, whatever the size of the tables and however often a doc_id occurs.
    sample = docs.where("text is not null").join(F.broadcast(marks), "doc_id").groupBy("doc_id", "good").agg(F.min("text").alias("text"))
    rows = staged(sample.mapInArrow(_features, "doc_id long, good boolean, slots array<long>, shape array<float>"), "quality-sample")
    flat = rows.select("doc_id", "good", F.explode("slots").alias("slot"))
    total, good = rows.agg(F.count(F.lit(1)), F.count_if("good")).first()
    table, last = np.zeros(1 << SLOT_BITS, np.float32), np.zeros(4, np.float32)
    if not 0 < good < total:
        return table, last
    expected = F.col("n") * (good / total)
    chosen = (flat.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("g"))
              .withColumn("gain", (F.col("g") - expected) ** 2 / (expected * (1 - good / total)))
              .orderBy(F.desc("gain"), "slot").limit(FEATURES).select("slot"))
    slots = np.sort(chosen.toPandas()["slot"].to_numpy(np.int64))
    used = F.broadcast(docs.sparkSession.createDataFrame([(int(s),) for s in slots], "slot long"))
    held = flat.join(used, "slot").groupBy("doc_id").agg(F.collect_set("slot").alias("held"))
    known = rows.select("doc_id", "good", "shape").join(held, "doc_id", "left").orderBy("doc_id").toPandas()
    x = np.zeros((len(known), len(slots) + 4), np.float32)
    for i, found in enumerate(known["held"]):
        if found is not None:
            x[i, np.searchsorted(slots, found)] = 1
    x[:, len(slots):] = np.stack(known["shape"]) * np.array([20, 5, 5, 1], np.float32)
    weights = _logistic(x, np.where(known["good"], 1.0, 0.0))
    table[slots] = weights[:len(slots)]
    return table, weights[len(slots):] * np.array([20, 5, 5, 1], np.float32)


def _score(shared) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, last = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            shapes = shape(texts)
            evidence = (shapes @ last).astype(float)
            for owner, found in word_slots(texts):
                evidence += np.bincount(owner, table[found], minlength=len(evidence))
            evidence = pa.array(evidence, pa.float64(), mask=shapes[:, 3] == 0)
            yield batch.drop_columns(["text"]).append_column("evidence", evidence)
    return score


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """Score every row of ``docs`` (doc_id, text and the columns named by ``host`` and ``section``).

    Returns doc_id, quality (probability that the document is good), evidence (log odds from
    the text alone), host_share, section_share, kept (quality of at least 0.5) and
    row_key (a hash of doc_id and text). A null host or section is a site of its own. A text
    that is null or has no words has quality 0 and is not kept. Without labels every
    other document is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_key"),
                       F.col(host).cast("string").alias("host"), F.col(section).cast("string").alias("section"))
    shared = docs.sparkSession.sparkContext.broadcast(fit_classifier(docs.select("doc_id", "text"), labels))
    scored = staged(docs.mapInArrow(_score(shared), "doc_id long, row_key long, host string, section string, evidence double")
                    .withColumn("p", 1 / (1 + F.exp(-F.col("evidence")))), "quality-scored")
    sections = staged(scored.groupBy("host", "section").agg(F.count("p").alias("n"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("s")),
                      "quality-sites")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    sites = hosts.where("host_n > 0")
    count, total = sites.agg(F.sum("host_n"), F.sum("host_s")).first()
    prior = (total or 0.5) / (count or 1)
    noise = prior * (1 - prior)
    # Spread of the hosts' shares beyond what sampling explains.
    spread = sites.agg(F.sum(F.col("host_n") * (F.col("host_s") / F.col("host_n") - prior) ** 2 - noise) / F.sum("host_n")).first()[0]
    pull = min(1e6, max(1.0, noise / max(spread or 0.0, 1e-9)))
    sections = (sections.join(hosts.withColumnRenamed("host", "_h"), F.col("host").eqNullSafe(F.col("_h")))
                .select(F.col("host").alias("_h"), F.col("section").alias("_s"), "n", "s", "host_n", "host_s"))
    own, one = F.coalesce("p", F.lit(0.0)), F.when(F.col("p").isNull(), 0).otherwise(1)
    rows = (scored.join(sections, F.col("host").eqNullSafe(F.col("_h")) & F.col("section").eqNullSafe(F.col("_s")))
            .withColumn("host_share", (F.col("host_s") - own + pull * prior) / (F.col("host_n") - one + pull))
            .withColumn("section_share", (F.col("s") - own + pull * F.col("host_share")) / (F.col("n") - one + pull)))
    odds = F.col("evidence") + _log_odds(F.col("section_share")) - _log_odds(F.lit(prior))
    quality = F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0))
    return (rows.withColumn("quality", quality)
            .select("doc_id", "quality", "evidence", "host_share", "section_share", (F.col("quality") >= ACCEPT).alias("kept"), "row_key"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps. Columns stay as they are."""
    good = score_quality(docs, labels).where("kept").select(F.col("row_key").alias("_row_key")).distinct()
    return (docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
            .join(good, "_row_key", "left_semi").drop("_row_key"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole documents table."""
    return score_quality(load(spark, data_dir, "documents", ["doc_id", "text", "source", "lang"]),
                         load(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))
