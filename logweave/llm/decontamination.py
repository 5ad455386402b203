"""Finding benchmark items inside training documents.

An item of L words is compared with every run of L words of every document. The
fingerprint of a run or an item is made of blocks: the 64-bit SimHash of each of a few
parts of equal length. Words that are replaced change the parts they lie in. A copy with
a similarity of 0.75 cannot have a changed word in every part, so it agrees with its item
on one whole block at least, and a join on the blocks finds it. Unrelated runs agree on
none. Words that are added or left out move the rest, so runs that begin a little before
or after a match are compared too. The pairs found are confirmed by their exact weighted
similarity: shared five-word shingles over all, each counted as often as it occurs.

Most of a text shares nothing with any item. A bit filter holds the shingles of all
items; runs that cannot reach the threshold because too few of their shingles are in
it are not fingerprinted. The filter grows with the items and has no false negatives, so
this loses no match.

An item with fewer than five words says too little to find inside a text: it
matches only a document that consists of just these words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import (SHINGLE_WORDS, hash_runs, mix, shingle_hashes, shingles_by_text, slices, text_bytes,
                                word_hashes, word_starts)
from logweave.sources.tables import load
from logweave.staging import staged

SIMILARITY = 0.75
#: The filter has this many bits for each shingle of an item, 2**24 (2 MB) at least and 2**30 (128 MB) at most. With less room,
#: long unrelated texts hold a few shingles by chance and are searched for every length.
FILTER_ROOM = 1024
LEAST_BITS, SLOT_BITS = 24, 30
#: Runs that begin up to so many words beside a match are compared as well.
SHIFT = 3
_SPAN_WORDS = 1 << 15

_ITEM = "item_id long, item_text string, length long, blocks array<long>, slots array<long>"
_RUN = "doc_id long, row_key long, start long, length long, blocks array<long>, run_text string"


def filter_slots(shingles: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """The filter position of each shingle of an item with ``length`` words; length 0 stands for any item."""
    return mix(shingles + np.uint64(0x9E3779B97F4A7C15) * np.asarray(length, np.uint64)) >> np.uint64(64 - SLOT_BITS)


class ShingleFilter:
    """Which filter positions are taken; ``data`` has one bit for 2**``shift`` neighbouring ones."""

    def __init__(self, data: bytes, shift: int):
        self.data, self.shift = np.frombuffer(data, np.uint8), np.uint64(shift)

    def __getitem__(self, slots: np.ndarray) -> np.ndarray:
        at = slots >> self.shift
        return (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def part_edges(length: int) -> np.ndarray:
    """Where the parts of ``length`` words begin, and the end.

    At the threshold a quarter of the shingles may be missing. A changed word at either end costs one of them, any other
    five; there is one part more than can be changed in this way.
    """
    changes = max(0, length - SHINGLE_WORDS + 1) // 4
    return np.linspace(0, length, 2 + min(changes, 2) + max(0, changes - 2) // SHINGLE_WORDS).astype(np.int64)


def fingerprints(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each of the ascending ``starts``."""
    out, a = np.empty(len(starts), np.int64), 0
    while a < len(starts):
        b = int(np.searchsorted(starts, starts[a] + _SPAN_WORDS))
        own, first = starts[a:b], starts[a]
        bits = np.unpackbits(words[first:own[-1] + length].view(np.uint8).reshape(-1, 8), axis=1)
        total = np.zeros((len(bits) + 1, 64), np.int32)
        np.cumsum(bits, axis=0, dtype=np.int32, out=total[1:])
        out[a:b] = np.packbits(2 * (total[own - first + length] - total[own - first]) > length, axis=1).view(np.int64).ravel()
        a = b
    return out


def _part_blocks(words: np.ndarray, starts: np.ndarray, size: int, length: int, part: int) -> np.ndarray:
    """Blocks of one part of runs of ``length`` words, given where the part begins in each. A block also tells length and part."""
    prints = fingerprints(words, starts, size).view(np.uint64)
    return mix(prints + mix(np.array([(length << 16) + part + 1], np.uint64))).view(np.int64)


def item_blocks(words: np.ndarray) -> list[int]:
    """The blocks of an item."""
    edges = part_edges(len(words))
    return [int(_part_blocks(words, edges[i:i + 1], edges[i + 1] - edges[i], len(words), i)[0]) for i in range(len(edges) - 1)]


def run_blocks(words: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The blocks of the runs of ``length`` words of one document from each start.

    An item may begin before the document does, or end after it. The first and the last run therefore also have the blocks
    of items that lack up to a quarter of their words there, and so has the only run of a shorter document.
    """
    edges, last = part_edges(length), len(words) - length
    usual, more = [], [[] for _ in starts]
    cut = [(np.arange(-(length // 4), min(0, last + length // 4 + 1)), 0, starts[0] == 0),
           (np.arange(max(0, last + 1), last + length // 4 + 1), -1, starts[-1] == max(0, last))]
    for part, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        if last >= 0:
            usual.append(_part_blocks(words, starts + low, high - low, length, part))
        for begins, run, own in cut:
            at = begins[(begins + low >= 0) & (begins + high <= len(words))] + low
            if own and len(at):
                more[run].append(_part_blocks(words, at, high - low, length, part))
    table = np.stack(usual, axis=1) if usual else np.zeros((len(starts), 0), np.int64)
    return [np.unique(np.concatenate([row, *extra])) if extra else row for row, extra in zip(table, more)]


def _describe_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, firsts = word_hashes(batch.column("item_text"))
        lengths = np.diff(firsts)
        blocks, slots = [], []
        for a, b in zip(firsts[:-1], firsts[1:]):
            blocks.append(item_blocks(hashes[a:b]))
            shingles = shingle_hashes(hashes[a:b])
            slots.append(np.unique(np.concatenate([filter_slots(shingles, b - a), filter_slots(shingles, 0)])).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), batch.column("item_text"), pa.array(lengths, pa.int64()),
             pa.array(blocks, pa.list_(pa.int64())), pa.array(slots, pa.list_(pa.int64()))], ["item_id", "item_text", "length", "blocks", "slots"])


def candidate_runs(words: np.ndarray, lengths: np.ndarray, held: ShingleFilter) -> Iterator[tuple[int, np.ndarray]]:
    """(item length, starts) of the runs of one document with enough shingles in the filter ``held``.

    A document shorter than an item is one run.
    """
    shingles = shingle_hashes(words)
    for length in lengths:
        if len(words) < SHINGLE_WORDS or length < SHINGLE_WORDS:
            if len(words) == length and held[filter_slots(shingles, length)].all():
                yield int(length), np.zeros(1, np.int64)
            continue
        size = length - SHINGLE_WORDS + 1
        if len(shingles) < SIMILARITY * size:
            continue
        known = np.concatenate([[0], np.cumsum(held[filter_slots(shingles, length)])])
        if known[-1] < SIMILARITY * size:
            continue
        wide = min(size, len(shingles))
        starts = np.flatnonzero(known[wide:] - known[:-wide] >= SIMILARITY * size)
        if len(starts):
            yield int(length), starts


def _find_runs(lengths: np.ndarray, shared, shift: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = ShingleFilter(shared.value, shift)
        least = SIMILARITY * max(1, lengths.min() - SHINGLE_WORDS + 1)
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            begins, firsts = word_starts(data, offsets)
            hashes = hash_runs(data, begins)
            ends = np.append(begins[1:], len(data))
            known = np.zeros(len(hashes) + 1, np.int64)
            if len(hashes) >= SHINGLE_WORDS:
                flags = held[filter_slots(shingle_hashes(hashes), 0)]
                known[1:len(flags) + 1] = np.cumsum(flags)
                known[len(flags) + 1:] = known[len(flags)]
            out = {c: [] for c in ("row", "start", "length", "blocks", "run_text")}
            short = np.diff(firsts) < SHINGLE_WORDS
            for i in np.flatnonzero(((known[firsts[1:]] - known[firsts[:-1]] >= least) | short) & (np.diff(firsts) > 0)):
                a, b = firsts[i], firsts[i + 1]
                for length, starts in candidate_runs(hashes[a:b], lengths, held):
                    wide = min(length, b - a)
                    out["blocks"] += run_blocks(hashes[a:b], starts, length)
                    out["row"].append(np.full(len(starts), i))
                    out["start"].append(starts)
                    out["length"].append(np.full(len(starts), length))
                    out["run_text"] += [data[begins[a + s]:min(ends[a + s + wide - 1], offsets[i + 1])].tobytes().decode()
                                        for s in starts]
            rows = np.concatenate(out["row"]) if out["row"] else np.zeros(0, np.int64)
            numbers = [pa.array(np.concatenate(out[c]) if out[c] else np.zeros(0, np.int64), pa.int64())
                       for c in ("start", "length")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("row_key").take(pa.array(rows)), *numbers,
                 pa.array(out["blocks"], pa.list_(pa.int64())), pa.array(out["run_text"], pa.string())],
                ["doc_id", "row_key", "start", "length", "blocks", "run_text"])
    return find


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger counts of every shingle."""
    if not len(a) or not len(b):
        return 0.0
    both, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(place[:len(a)], minlength=len(both)), np.bincount(place[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [weighted_similarity(a, b) for a, b in
                 zip(shingles_by_text(batch.column("run_text")), shingles_by_text(batch.column("item_text")))]
        out = batch.select(["doc_id", "row_key", "item_id", "start", "length"]).append_column("similarity", pa.array(found, pa.float64()))
        yield out.filter(pa.array(np.array(found) >= SIMILARITY))


def _filter_of(slots: DataFrame) -> tuple[bytes, int]:
    """A filter of the column ``slot``, built from partial bitmaps, and how many low bits of a slot it leaves out."""
    bits = min(SLOT_BITS, max(LEAST_BITS, (slots.count() * FILTER_ROOM).bit_length()))
    at = F.shiftright("slot", SLOT_BITS - bits)
    parts = slots.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at.bitwiseAND((1 << 15) - 1)).alias("bitmap"))
    data = np.zeros((1 << (bits - 15), 1 << 12), np.uint8)
    for r in parts.collect():
        data[r.part] = np.frombuffer(r.bitmap, np.uint8)
    return data.tobytes(), SLOT_BITS - bits


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold items of ``items`` (item_id, text); other columns are ignored.

    Returns one row per document row and item found: doc_id, item_id, similarity (0.75
    to 1), start (first word of the most similar run), length (its words) and row_key (a
    hash of doc_id and text). Documents without a match, and null or blank texts
    on either side, give no row.
    """
    spark = docs.sparkSession
    named = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item_text"))
    known = staged(named.where(F.trim(F.regexp_replace("item_text", r"[\x09-\x0D]", " ")) != "")
                   .mapInArrow(_describe_items, _ITEM), "leak-items")
    lengths = np.array(sorted(r[0] for r in known.select("length").distinct().collect()), np.int64)
    if not len(lengths):
        return spark.createDataFrame([], "doc_id long, item_id long, similarity double, start long, length long, row_key long")
    data, shift = _filter_of(known.select(F.explode("slots").alias("slot")))
    shared = spark.sparkContext.broadcast(data)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    runs = staged(keyed.mapInArrow(_find_runs(lengths, shared, shift), _RUN).distinct(), "leak-runs")

    found = (runs.select("row_key", "start", "length", F.explode("blocks").alias("block"))
             .join(known.select("item_id", F.explode("blocks").alias("block")), "block").select("row_key", "start", "length", "item_id").distinct())
    beside = F.explode(F.sequence(F.col("start") - SHIFT, F.col("start") + SHIFT))
    pairs = found.select("row_key", "length", "item_id", beside.alias("start")).distinct()
    texts = pairs.join(runs, ["row_key", "start", "length"]).join(known.select("item_id", "item_text"), "item_id")
    matches = texts.select("doc_id", "row_key", "item_id", "start", "length", "run_text", "item_text").mapInArrow(
        _compare, "doc_id long, row_key long, item_id long, start long, length long, similarity double")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "length")).alias("best")
    return (matches.groupBy("row_key", "doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start"), "best.length", "row_key"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found. Columns stay as they are."""
    leaks = contaminated(docs, items).select(F.col("row_key").alias("_row_key")).distinct()
    return (docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
            .join(leaks, "_row_key", "left_anti").drop("_row_key"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return contaminated(load(spark, data_dir, "documents", ["doc_id", "text"]), load(spark, data_dir, "benchmark", ["item_id", "text"]))
