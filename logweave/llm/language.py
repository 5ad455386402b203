"""Language identification: known words first, then shorter and shorter character runs.

The model holds, for every language, how often each word and each run of one to five
characters occurs. A known word votes with its log frequency in each language. An
unknown word falls back to its runs of five characters; if none is known, to those
of four, and so on. The votes of a text's words are summed.

The model is fitted on at most ``SAMPLE_DOCS`` documents of every language and keeps
the ``MOST_WORDS`` most frequent words of every language and as many runs of each length,
which bounds what is sent to the tasks. Texts are always read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.letters import gram_hashes, letter_words, whole_word_hashes
from logweave.operators.joins import broadcast_join
from logweave.sources.tables import load
from logweave.staging import staged

SAMPLE_DOCS = 2000
MOST_WORDS = 100_000
LONGEST_RUN = 5
UNKNOWN = "und"
_EDGE = 0x110000


@dataclass
class LanguageModel:
    """Languages, and by run length (0: whole words) the sorted hashes with a row of log frequencies each."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _runs(codes: np.ndarray, begins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` characters inside words, edge marks included, and the word each belongs to."""
    hashes = gram_hashes(codes, n)
    word = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(codes))))[:len(hashes)]
    ends = np.append(begins[1:], len(codes))
    inside = np.arange(len(hashes)) + n <= ends[word]
    if n == 1:
        inside &= codes[:len(hashes)] != _EDGE
    return hashes[inside], word[inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for owner, codes, begins in letter_words(batch.column("text")):
            for lang in set(langs[owner]):
                for n in range(LONGEST_RUN + 1):
                    hashes, word = _runs(codes, begins, n) if n else (whole_word_hashes(codes, begins), np.arange(len(begins)))
                    keys, counts = np.unique(hashes[langs[owner[word]] == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), n, np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["lang", "n", "hash", "count"])


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, most_words: int = MOST_WORDS) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang). About ``sample_docs`` documents of each language are used."""
    usable = labelled.where("lang is not null and text is not null")
    shares = usable.groupBy("lang").agg(F.least(F.lit(1.0), sample_docs / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    # Texts stay where they are read: one row per language goes to them.
    sample = broadcast_join(usable, shares, "lang").where(draw < F.col("share")).select("lang", "text")
    counts = sample.mapInArrow(_count, "lang string, n int, hash long, count long")
    counts = staged(counts.groupBy("lang", "n", "hash").agg(F.sum("count").alias("count")), "language-counts")
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    most = Window.partitionBy("n", "lang").orderBy(F.desc("count"), "hash")
    frequent = counts.withColumn("place", F.row_number().over(most)).where(F.col("place") <= most_words).select("n", "hash").distinct()
    by_hash = staged(counts.join(frequent, ["n", "hash"], "left_semi").groupBy("n", "hash").agg(F.sum("count").alias("total"), *[
        F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("count"))), F.lit(0)).alias(f"in_{i}")
        for i, lang in enumerate(languages)]), "language-counts")
    tables = {}
    for n in range(LONGEST_RUN + 1):
        kept = by_hash.where(F.col("n") == n).toPandas()
        keys = kept["hash"].to_numpy(np.int64).view(np.uint64)
        held = kept[[f"in_{i}" for i in range(len(languages))]].to_numpy(float) + 0.5
        order = np.argsort(keys)
        tables[n] = keys[order], np.log(held / held.sum(axis=0))[order].astype(np.float32)
    return LanguageModel(languages, tables)


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``table`` and which hashes are known."""
    keys = table[0]
    if not len(keys):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


def word_votes(model: LanguageModel, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of log frequencies for every word."""
    at, known = _look_up(model.tables[0], whole_word_hashes(codes, begins))
    votes = np.zeros((len(begins), len(model.languages)), np.float32)
    votes[known] = model.tables[0][1][at[known]]
    open_words = ~known
    for n in range(LONGEST_RUN, 0, -1):
        if not open_words.any():
            break
        lengths = np.diff(np.append(begins, len(codes)))
        index = np.flatnonzero(open_words)
        part = codes[np.repeat(open_words, lengths)]
        part_begins = np.cumsum(lengths[index]) - lengths[index]
        hashes, word = _runs(part, part_begins, n)
        at, known = _look_up(model.tables[n], hashes)
        word, rows = word[known], model.tables[n][1][at[known]]
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(np.append(first, len(word)))
            votes[index[word[first]]] = np.add.reduceat(rows, first, axis=0) / counts[:, None]
            open_words[index[word[first]]] = False
    return votes


def _predict(shared) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            total, words = np.zeros((batch.num_rows, len(model.languages))), np.zeros(batch.num_rows, bool)
            for owner, codes, begins in letter_words(batch.column("text")):
                words[owner] = True
                if model.languages:
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    total[owner[first]] += np.add.reduceat(word_votes(model, codes, begins).astype(float), first, axis=0)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if model.languages:
                best[words] = total[words].argmax(axis=1)
                score[words] = 1 / np.exp(total[words] - total[words].max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "held_out", "lang_pred", "score"])
    return predict


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a quarter of all ids, by checksum. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text, lang; other columns are ignored).

    Fits on rows that have a lang and an id and are not held out, then predicts from the text
    alone. Returns doc_id, held_out, lang_pred and score (its probability among the
    languages learned). A text that is null or has no letter is ``und`` with score 0;
    so is every text when there is nothing to learn from.
    """
    marked = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = fit(marked.where("not held_out and doc_id is not null"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return marked.select("doc_id", "held_out", "text").mapInArrow(
        _predict(shared), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of the whole documents table."""
    return identify_languages(load(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
