"""Hashing of words and word shingles over whole Arrow columns with numpy.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``; the
letters A-Z count as lower case. Texts are UTF-8, so no character of any
language is cut. Every function is deterministic across processes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[_SPACE] = 0
_SHINGLE_FACTORS = np.random.default_rng(20240502).integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts joined, and where each text begins (one more offset than texts). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about SLICE_BYTES of text each; a longer text is a batch of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + SLICE_BYTES, "right")))
            yield batch.slice(a, b - a)
            a = b


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin, and the index of each text's first word."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    starts, firsts = word_starts(data, offsets)
    return hash_runs(data, starts), firsts


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start up to the next one, blanks ignored, in segments of bounded size."""
    out = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SEGMENT_BYTES, "right")))
        lo, hi = starts[a], ends[b - 1]
        own = starts[a:b] - lo
        lengths = np.diff(np.append(own, hi - lo))
        within = np.arange(hi - lo) - np.repeat(own, lengths)
        powers = np.full(int(lengths.max()), _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        out[a:b] = np.add.reduceat(_BYTE_VALUES[data[lo:hi]] * powers[within], own)
        a = b
    return mix(out)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of every run of five words, in order; of the whole sequence when it is shorter; none without words."""
    if not len(words):
        return words
    n = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _SHINGLE_FACTORS[k]
    return mix(total)


def shingles_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, repeats included."""
    hashes, firsts = word_hashes(texts)
    for a, b in zip(firsts[:-1], firsts[1:]):
        yield shingle_hashes(hashes[a:b])
