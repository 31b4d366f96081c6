"""Hashes of the words of many texts at once, computed on Arrow's own buffers.

A word's hash is a polynomial over a table of random 64-bit numbers per byte,
so that no Python code runs per character or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
WORD_BITS = 2**64
#: Bytes of the whole texts that are worked on together, and of each step within.
PIECE_BYTES = 1 << 20
PART_BYTES = 1 << 18


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i below ``size``."""
    steps = np.full((2, size), [[BASE], [pow(BASE, -1, WORD_BITS)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def byte_numbers(silent: bytes, fold_case: bool) -> np.ndarray:
    """A random number per byte value; ``silent`` bytes add nothing to a hash."""
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(silent)] = 0
    return table


def run_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes from one start to the next.

    Bytes are taken part by part, so that long data need little memory besides the result.
    """
    found = np.zeros(len(starts), np.uint64)
    up, down = powers(PART_BYTES)
    for a in range(0, len(data), PART_BYTES):
        part = table[data[a : a + PART_BYTES]]
        part *= up[: len(part)]
        first, last = np.searchsorted(starts, (a, a + PART_BYTES))
        here = starts[first:last] - a
        if first and (len(here) == 0 or here[0]):
            # The run that an earlier part began.
            rest = int(part[: here[0] if len(here) else None].sum(dtype=np.uint64)) * pow(BASE, a - int(starts[first - 1]), WORD_BITS)
            found[first - 1] = (int(found[first - 1]) + rest) % WORD_BITS
        if len(here):
            found[first:last] = np.add.reduceat(part, here) * down[here]
    for a in range(0, len(found), PART_BYTES):
        found[a : a + PART_BYTES] = mixed(found[a : a + PART_BYTES])
    return found


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about PIECE_BYTES; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
