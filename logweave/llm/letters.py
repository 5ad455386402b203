"""Words as runs of letters, over whole Arrow columns with numpy.

A letter is a character of a Unicode letter category; case is ignored. Very long
texts are read in pieces, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from logweave.llm.words import mix

PIECE_CHARS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_EDGE = 0x110000


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower-case form where that is one character."""
    letter, lower = np.zeros(_EDGE, bool), np.arange(_EDGE, dtype=np.uint32)
    for code in range(_EDGE):
        char = chr(code)
        if char.isalpha():
            letter[code] = True
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
    return letter, lower


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Texts with their index, in groups of bounded length; a longer text is cut after a blank where it has one."""
    rows, parts, size = [], [], 0
    for i, text in enumerate(texts.to_pylist()):
        at = 0
        while text is not None and at < len(text):
            end = at + PIECE_CHARS
            if end < len(text):
                end = text.rfind(" ", at, end) + 1 or end
            if parts and size + min(end, len(text)) - at > PIECE_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(i)
            parts.append(text[at:end])
            size += len(parts[-1])
            at = end
    if parts:
        yield rows, parts


def letter_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index of each word, code points of the words with an edge mark around each, begin of each word).

    A word's code points run from one mark to the next one, both included; words share
    no marks.
    """
    letter, lower = _tables()
    for rows, parts in _pieces(texts):
        # A blank after each part keeps words of different texts apart.
        codes = np.frombuffer((" ".join(parts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        owner_ends = np.cumsum([len(p) + 1 for p in parts])
        solid = np.concatenate([[False], letter[codes]])
        first = np.flatnonzero(solid[1:] & ~solid[:-1])
        if not len(first):
            continue
        last = np.flatnonzero(solid[:-1] & ~solid[1:])
        owner = np.asarray(rows)[np.searchsorted(owner_ends, first, "right")]
        lengths = last - first + 2
        begins = np.cumsum(lengths) - lengths
        out = np.full(int(lengths.sum()), _EDGE, np.uint32)
        inner = np.ones(len(out), bool)
        inner[begins] = False
        inner[begins + lengths - 1] = False
        out[inner] = lower[codes[solid[1:]]]
        yield owner, out, begins


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` characters from every position; runs past the end are cut off."""
    total = np.full(max(0, len(codes) - n + 1), n, np.uint64)
    for k in range(n):
        total = (total + codes[k:len(codes) - n + 1 + k].astype(np.uint64) + np.uint64(1)) * _STEP
        total ^= total >> np.uint64(29)
    return mix(total)


def whole_word_hashes(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each word."""
    lengths = np.diff(np.append(begins, len(codes)))
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    within = np.arange(len(codes)) - np.repeat(begins, lengths)
    return mix(np.add.reduceat(mix(codes.astype(np.uint64)) * powers[within], begins))
