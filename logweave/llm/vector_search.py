"""Exact top-k search by inner product on a bit-sliced index.

The index holds blocks of rows. Every vector component is scaled to an integer
and stored bit by bit: one bitmap over the rows of a block for each component and
bit. A query adds the bitmaps that its own bits select, with carries, into the
bitmaps of the score. The best rows are then chosen from the most significant
score bitmap downward, and rows that tie at the boundary are settled by id. Scores
are exact integers, so nothing is missed.

Queries come to the index: every block stays in one task, which answers group after group of
queries. Only a small index is copied, so that all tasks have work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.sources.tables import load
from logweave.staging import staged

SCALE = 256
BLOCK_ROWS = 16384
GROUP_QUERIES = 256
#: Blocks and their copies together are at least so many.
LEAST_CELLS = 64

_FOUND = "query_id long, query_key long, vec_id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    flat, counts = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(counts), width), np.int64)
    out[np.arange(width) < counts[:, None]] = flat
    return out


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a partition: its ids in order, and its bitmaps."""
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    rows = pa.Table.from_batches(table).sort_by("vec_id").combine_chunks()
    vectors = rows.column("vec").combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.chunk(0)
    width = int(np.diff(vectors.offsets.to_numpy()).max(initial=0))
    values = _matrix(vectors, width)
    lowest = values.min(axis=0, initial=0)
    raised = (values - lowest).astype(np.uint64)
    bits = int(raised.max(initial=0)).bit_length()
    padded = np.zeros((-(-len(values) // 64) * 64, width), np.uint64)
    padded[:len(values)] = raised
    slices = [np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T, axis=1) for b in range(bits)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([TaskContext.get().partitionId()]), pa.array([rows.column("vec_id").to_numpy().tobytes()], pa.binary()),
         pa.array([lowest.tobytes()], pa.binary()), pa.array([bits]),
         pa.array([np.stack(slices).tobytes() if slices else b""], pa.binary())],
        ["block", "ids", "lowest", "bits", "slices"])


def add_bitmaps(planes: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Add numbers held as bitmaps.

    ``planes[w]`` has bitmaps in rows whose bits are worth 2**w each. Three of one
    worth become one of it and one of twice its worth, until one is left of each.
    """
    out, w = [], 0
    while planes:
        rows = planes.pop(w, None)
        if rows is None:
            out.append(None)
            w += 1
            continue
        while len(rows) > 1:
            n = len(rows) // 3
            if n:
                a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
                either = a ^ b
                total, carry = either ^ c, (a & b) | (either & c)
                rest = rows[3 * n:]
            else:
                total, carry, rest = rows[:1] ^ rows[1:], rows[:1] & rows[1:], rows[:0]
            rows = np.concatenate([total, rest]) if len(rest) else total
            above = planes.get(w + 1)
            planes[w + 1] = carry if above is None else np.concatenate([above, carry])
        out.append(rows[0])
        w += 1
    return out


def best_rows(score: list[np.ndarray], open_rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` rows of ``open_rows`` with the highest scores; ties go to the first positions."""
    sure, tied = np.zeros_like(open_rows), open_rows
    for plane in reversed(score):
        ones = tied & plane if plane is not None else np.zeros_like(tied)
        n = int(np.bitwise_count(sure | ones).sum())
        if n > k:
            tied = ones
        else:
            sure = sure | ones
            tied = tied & ~ones
            if n == k:
                break
    chosen = np.flatnonzero(np.unpackbits(sure.view(np.uint8)))
    missing = k - len(chosen)
    if missing > 0:
        chosen = np.append(chosen, np.flatnonzero(np.unpackbits(tied.view(np.uint8)))[:missing])
    return chosen


def _search_block(ids: np.ndarray, lowest: np.ndarray, slices: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best rows in one block: index of the query, ids and scores."""
    bits, width, words = slices.shape
    full = np.zeros(words * 64, np.uint8)
    full[:len(ids)] = 1
    full = np.packbits(full).view(np.uint64)
    # 64-bit sums wrap around, which leaves every score right that fits in 64 bits; the others are found by a second sum in floats.
    ceiling = np.array([(1 << bits) - 1], np.uint64)
    for i, query in enumerate(queries[:, :width] if queries.shape[1] >= width else
                              np.pad(queries, ((0, 0), (0, width - queries.shape[1])))):
        size, negative = np.abs(query), query < 0
        # A negative factor times x is its size times (ceiling - x), less a constant.
        signed = np.where(negative[None, :, None], ~slices, slices)
        planes: dict[int, list] = {}
        for j in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero((size >> j) & 1)
            for b in range(bits if len(used) else 0):
                planes.setdefault(j + b, []).append(signed[b, used])
        score = add_bitmaps({w: np.concatenate(p) for w, p in planes.items()})
        own = np.zeros(words * 64, np.uint8)
        own[np.searchsorted(ids, query_ids[i], "left"):np.searchsorted(ids, query_ids[i], "right")] = 1
        rows = best_rows(score, full & ~np.packbits(own).view(np.uint64), k)
        lost = size[negative].astype(np.uint64).sum(keepdims=True)
        worth = np.zeros(len(rows), np.uint64) + (query * lowest).sum(keepdims=True).view(np.uint64) - ceiling * lost
        about = np.zeros(len(rows)) + (query.astype(float) * lowest).sum() - ceiling.astype(float) * lost
        for w, plane in enumerate(score):
            if plane is not None:
                held = (plane.view(np.uint8)[rows >> 3] >> (7 - (rows & 7)).astype(np.uint8)) & 1
                worth += held.astype(np.uint64) << np.uint64(w) if w < 64 else np.uint64(0)
                about += np.ldexp(held.astype(float), w)
        if (np.abs(about) >= 2.0 ** 63).any():
            raise OverflowError(f"a score of query {query_ids[i]} does not fit in 64 bits")
        yield i, ids[rows], worth.view(np.int64)


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order: a block of the index, then the groups of queries that it answers."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["ids"] is not None:
                    ids, lowest = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lowest"], np.int64)
                    slices = np.frombuffer(row["slices"], np.uint64).reshape(row["bits"], len(lowest), -(-len(ids) // 64))
                    continue
                query_ids, keys = (np.array(row[c], np.int64) for c in ("query_ids", "query_keys"))
                width = max(map(len, row["vecs"]))
                queries = np.array([v + [0] * (width - len(v)) for v in row["vecs"]], np.int64).reshape(len(keys), width)
                for q, found, scores in _search_block(ids, lowest, slices, query_ids, queries, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query_ids[q])), pa.array(np.full(len(found), keys[q])),
                         pa.array(found), pa.array(scores)], ["query_id", "query_key", "vec_id", "score"])
    return search


def integer_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """vec_id and ``vec``: floor(256 x) for every component.

    Rows without an id and vectors that are null or hold a null, infinite or
    undefined component are left out.
    """
    x = F.col(column)
    sound = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vec"))


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``rows`` with the highest inner product for every row of ``queries``.

    Both have vec_id and vec (see :func:`integer_vectors`). Rows with the query's own
    id are no candidates. Shorter vectors count as filled with zeros. Returns
    query_id, rank (from 1), vec_id, score and query_key, which tells queries with one
    id but other vectors apart; equal query rows are answered once. Equal scores
    rank by vec_id. Without other rows a query has no result.
    """
    count = rows.count()
    blocks = max(1, -(-count // BLOCK_ROWS))
    index = staged(rows.repartition(blocks).mapInArrow(
        _index, "block long, ids binary, lowest binary, bits long, slices binary"), "bit-index")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.xxhash64("vec").alias("query_key"), "vec").distinct()
    groups = max(1, -(-asked.count() // GROUP_QUERIES))
    copies = -(-LEAST_CELLS // blocks)
    grouped = (asked.groupBy(F.pmod(F.xxhash64("query_id", "query_key"), F.lit(groups)).alias("group"))
               .agg(F.collect_list(F.struct("query_id", "query_key", "vec")).alias("q"))
               .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"), (F.col("group") % copies).cast("int").alias("copy"),
                       F.col("q.query_id").alias("query_ids"), F.col("q.query_key").alias("query_keys"), F.col("q.vec").alias("vecs")))
    copied = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    both = copied.unionByName(grouped.join(index.select("block"), "block", "left_semi"), allowMissingColumns=True)
    cells = (both.repartitionById(blocks * copies, (F.col("block") * copies + F.col("copy")).cast("int"))
             .sortWithinPartitions("block", "copy", F.col("ids").isNull()))
    found = cells.drop("block", "copy").mapInArrow(_searcher(k), _FOUND)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "query_key"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows for every fiftieth row of the whole embeddings table."""
    vectors = integer_vectors(load(spark, data_dir, "embeddings", ["vec_id", "embedding"]), "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
