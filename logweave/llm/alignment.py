"""Which tokens of two tokenizers cover the same bytes, and how usual the pairs of a document are.

Both tokenizers encode every text. Two tokens are linked where their byte ranges
overlap. For every linked pair of ids, the documents that hold it are kept as
compressed bitmaps: the words of 64 documents that have a bit set. Bitmaps of the texts
a task reads are merged by OR into blocks of documents, and their bits are counted to
get how many documents of the whole corpus hold the pair. How often a document holds it
is kept in further planes, one for every binary digit of the repeats. The bitmaps then
serve as postings that carry the counts back to the documents.

A block is bounded by its entries, so a pair that nearly all documents hold is spread over
as many rows as there are blocks, and its bits are summed before they are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.words import slices
from logweave.sources.tables import load
from logweave.staging import staged

#: A block of documents is closed once it has so many entries of a pair in a document.
BLOCK_ENTRIES = 2_000_000
#: An entry is one number: the first id, the second id and the document's place in its block.
ID_BITS, DOC_BITS = 21, 20
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_INDEXED = ("block long, doc struct<doc_id:long,at:int,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>, "
            "posting struct<a:int,b:int,plane:int,docs:long,words:array<int>,bits:array<long>>")
_DOC = pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                  ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_POSTING = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("docs", pa.int64()),
                      ("words", pa.list_(pa.int32())), ("bits", pa.list_(pa.int64()))])
_WORDS_AT_ONCE = 1 << 18


class Tokenizer(NamedTuple):
    """``encode`` turns texts into lists of ids; ``pieces`` holds the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write every byte as one visible letter: printable ones as themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.cache
def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE tokenizer from its JSON file, whose ids must follow the order of the merges.

    Texts are encoded with a space before them. Special tokens inside texts are plain text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {path} do not follow its merges")
    letters = _byte_of_letter()
    pieces = [b""] * (max(model["vocab"].values()) + 1)
    for written, token in model["vocab"].items():
        pieces[token] = bytes(letters[c] for c in written) if all(c in letters for c in written) else written.encode()
    last = max(merged, default=len(letters))
    ranks = {piece: token for token, piece in enumerate(pieces) if token <= last}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces)


@functools.cache
def piece_tokenizer(path: str) -> Tokenizer:
    """A sentence-piece tokenizer, which puts a space before every text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


class Links(NamedTuple):
    """Links of a few texts in order: ids of both sides and the text (its index) of each, then figures per text."""

    a: np.ndarray
    b: np.ndarray
    text: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]


@functools.cache
def _decimals(size: int) -> np.ndarray:
    """The digits of every number below ``size`` in one row each, unused places 0, with one more place for a mark."""
    width = len(str(size - 1))
    written = np.array([str(i) for i in range(size)], f"S{width + 1}")
    return written.view(np.uint8).reshape(size, width + 1)


def _digests(ids: list[np.ndarray], ends: list[np.ndarray], both: np.ndarray, text_ends: np.ndarray) -> list[str]:
    """The sha256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``.

    ``ends`` are the byte positions where tokens end, ``both`` those where tokens of both sides do.
    """
    upto = [np.searchsorted(e, both, "right") for e in ends]
    group = [np.searchsorted(both, e) for e in ends]
    places = [np.arange(len(ids[0])) + np.append(0, upto[1])[group[0]], np.arange(len(ids[1])) + upto[0][group[1]]]
    digits = _decimals(1 + max(int(i.max()) for i in ids))
    rows = np.empty((len(ids[0]) + len(ids[1]), digits.shape[1]), np.uint8)
    for side, mark in enumerate(b"|;"):
        written = digits[ids[side]]
        written[:, -1] = ord(",")
        written[upto[side] - 1, -1] = mark
        rows[places[side]] = written
    lengths = np.append(0, np.cumsum(np.count_nonzero(rows, axis=1)))
    letters = rows[rows != 0].tobytes()
    cuts = lengths[np.append(0, sum(np.searchsorted(e, text_ends, "right") for e in ends))]
    return [hashlib.sha256(letters[i:j - 1]).hexdigest() for i, j in zip(cuts[:-1], cuts[1:])]


def link(texts: list[str], a: Tokenizer, b: Tokenizer) -> Links:
    """Link the tokens of both tokenizers. Texts that are empty or that one of them does not give back have none."""
    ids_a, ids_b, sizes = [], [], np.zeros(len(texts), np.int64)
    for i, (text, of_a, of_b) in enumerate(zip(texts, a.encode(texts), b.encode(texts))):
        data = b" " + text.encode()
        if text and b"".join(map(a.pieces.__getitem__, of_a)) == data == b"".join(map(b.pieces.__getitem__, of_b)):
            ids_a.append(of_a), ids_b.append(of_b)
            sizes[i] = len(data)
    held = np.flatnonzero(sizes)
    n_a, n_b, n_groups = (np.zeros(len(texts), np.int64) for _ in range(3))
    digests = [""] * len(texts)
    if not len(held):
        none = np.zeros(0, np.int64)
        return Links(none, none, none, n_a, n_b, n_groups, digests)
    n_a[held], n_b[held] = [len(x) for x in ids_a], [len(x) for x in ids_b]
    ids = [np.concatenate([np.array(x, np.int64) for x in side]) for side in (ids_a, ids_b)]
    ends = [np.cumsum(np.array([len(p) for p in t.pieces])[i]) for t, i in zip((a, b), ids)]
    text_ends = np.cumsum(sizes[held])
    at = np.zeros(text_ends[-1] + 1, np.uint8)
    at[ends[0]] = 1
    at[ends[1]] += 2
    # Between two neighbouring ends lies one token of each side: one link.
    cuts = np.flatnonzero(at)
    ended = at[cuts]
    both = cuts[ended == 3]
    n_groups[held] = np.diff(np.searchsorted(both, text_ends, "right"), prepend=0)
    for i, digest in zip(held, _digests(ids, ends, both, text_ends)):
        digests[i] = digest
    linked = [side[np.cumsum(ended & bit != 0) - (ended & bit != 0)] for side, bit in zip(ids, (1, 2))]
    return Links(*linked, held[np.searchsorted(text_ends, cuts)], n_a, n_b, n_groups, digests)


def _struct(kind: pa.StructType, *columns) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))


def _planes(keys: np.ndarray, times: np.ndarray) -> Iterator[pa.StructArray]:
    """Postings of one block, a row for every pair and plane; ``times`` counts the links of an entry.

    Plane 0 has all documents that hold the pair. Plane p has those whose links after the first have binary digit p - 1 set.
    """
    order = np.argsort(keys, kind="stable")
    keys, more = keys[order], times[order] - 1
    for plane in range(1 + int(more.max()).bit_length()):
        own = keys[(more >> (plane - 1)) & 1 == 1] if plane else keys
        firsts = np.flatnonzero(np.diff(own >> 6, prepend=-1))
        bits = np.bitwise_or.reduceat(np.uint64(1) << (own & 63).astype(np.uint64), firsts)
        words = own[firsts] >> 6
        pairs = words >> (DOC_BITS - 6)
        rows = np.flatnonzero(np.diff(pairs, prepend=-1))
        lists = pa.array(np.append(rows, len(words)), pa.int32())
        yield _struct(_POSTING, pairs[rows] >> ID_BITS, pairs[rows] & ((1 << ID_BITS) - 1), np.full(len(rows), plane),
                      np.add.reduceat(np.bitwise_count(bits), rows, dtype=np.int64),
                      pa.ListArray.from_arrays(lists, pa.array(words & ((1 << (DOC_BITS - 6)) - 1), pa.int32())),
                      pa.ListArray.from_arrays(lists, pa.array(bits.view(np.int64))))


def _batch(block: int, rows: pa.StructArray) -> pa.RecordBatch:
    docs, postings = (rows if rows.type == kind else pa.nulls(len(rows), kind) for kind in (_DOC, _POSTING))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), block)), docs, postings], ["block", "doc", "posting"])


def _index(batches: Iterator[pa.RecordBatch], folder: str | None) -> Iterator[pa.RecordBatch]:
    """A row for every document, and the postings of every block of documents."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    a, b = byte_level_tokenizer(os.path.join(folder, BYTE_LEVEL_FILE)), piece_tokenizer(os.path.join(folder, PIECE_FILE))
    block, docs, keys, times = TaskContext.get().partitionId() << 32, 0, [], []
    for batch in slices(batches, "text"):
        if docs + batch.num_rows > 1 << DOC_BITS or sum(map(len, keys)) > BLOCK_ENTRIES:
            yield from (_batch(block, rows) for rows in _planes(np.concatenate(keys), np.concatenate(times)))
            block, docs, keys, times = block + 1, 0, [], []
        found = link([t or "" for t in batch.column("text").to_pylist()], a, b)
        entries = (((found.a << ID_BITS) + found.b) << DOC_BITS) + found.text + docs
        yield _batch(block, _struct(_DOC, batch.column("doc_id"), np.arange(docs, docs + batch.num_rows), found.n_a, found.n_b, found.n_groups,
                                    np.bincount(found.text, minlength=batch.num_rows), found.digests))
        docs += batch.num_rows
        for part, add in zip(np.unique(entries, return_counts=True), (keys, times)):
            add.append(part)
    if any(map(len, keys)):
        yield from (_batch(block, rows) for rows in _planes(np.concatenate(keys), np.concatenate(times)))


def _scores(key: tuple[pa.Scalar], postings: pa.Table) -> pa.Table:
    """For every document of one block: its links whose pair is the most usual of the first id, and the counts of all its links."""
    rows = np.repeat(np.arange(len(postings)), pc.list_value_length(postings["words"]).to_numpy())
    words, bits = (pc.list_flatten(postings[c]).to_numpy() for c in ("words", "bits"))
    plane, held, best = (postings[c].to_numpy() for c in ("plane", "held", "best"))
    weight = np.int64(1) << np.maximum(plane - 1, 0).astype(np.int64)
    n_best, low, high = (np.zeros((int(words.max()) + 1) * 64) for _ in range(3))
    for i in range(0, len(words), _WORDS_AT_ONCE):
        own = bits[i:i + _WORDS_AT_ONCE].view(np.uint8)
        at = np.flatnonzero(np.unpackbits(own, bitorder="little"))
        row = rows[i + (at >> 6)]
        doc = words[i + (at >> 6)] * 64 + (at & 63)
        n_best += np.bincount(doc, weight[row] * best[row], len(n_best))
        # Two halves, so that sums of floats stay exact however many documents there are.
        low += np.bincount(doc, weight[row] * (held[row] & 0xFFFFF), len(low))
        high += np.bincount(doc, weight[row] * (held[row] >> 20), len(high))
    sums = (high.astype(np.int64) << 20) + low.astype(np.int64)
    at = np.flatnonzero(sums)
    return pa.table({"block": np.full(len(at), key[0].as_py()), "at": at.astype(np.int32), "n_best": n_best[at].astype(np.int64), "count_sum": sums[at]})


class Alignment(NamedTuple):
    """``docs``: a row for every document. ``pairs`` (a, b, docs, links, best): a row for every linked pair of ids."""

    docs: DataFrame
    pairs: DataFrame


def align(docs: DataFrame, folder: str | None = None) -> Alignment:
    """Link the tokens of two tokenizers over ``docs`` (doc_id long, text string; other columns are ignored).

    ``folder`` holds the tokenizers' files, on every executor; by default it is TOKENIZER_DIR.

    A row of ``docs``: doc_id, n_a, n_b (tokens of each side), n_groups (runs of bytes that end on both sides),
    n_links, n_best (links whose pair is the one that most documents hold among those of its first id, ties
    included), count_sum (documents that hold the pair, summed over links) and groups_sha256. Texts that are null
    or empty, or that a tokenizer does not give back byte by byte, have zeros and an empty digest. Repeated rows
    count as documents of their own.
    """
    indexed = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        functools.partial(_index, folder=folder), _INDEXED), "aligned")
    postings = indexed.where("posting is not null").select("block", "posting.*")
    in_plane = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    pairs = postings.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, F.col("docs"))).alias("docs"),
                                           F.sum(F.col("docs") * in_plane).alias("links"))
    pairs = staged(pairs.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a"))), "aligned-pairs")
    scores = (postings.drop("docs").join(pairs.select("a", "b", F.col("docs").alias("held"), "best"), ["a", "b"])
              .select("block", "plane", "words", "bits", "held", "best").groupBy("block")
              .applyInArrow(_scores, "block long, at int, n_best long, count_sum long"))
    scored = (indexed.where("doc is not null").select("block", "doc.*").join(scores, ["block", "at"], "left")
              .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                      F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    return Alignment(scored, pairs)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token links of the whole documents table."""
    return align(load(spark, data_dir, "documents", ["doc_id", "text"])).docs
