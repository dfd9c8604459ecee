"""Words of whole texts as NumPy arrays: their places in the bytes and 64-bit hashes.

All words of a block of texts are hashed at once.  Each byte stands for a random
number, weighed by a power that belongs to its place; a word's hash is the
difference of two running sums, brought back to the first place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from shelfwise.llm.blocks import mixed

BLOCK_BYTES = 4_000_000
SEGMENT = 1 << 14
STEP = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype="u8")


class Words(NamedTuple):
    """``start`` and ``end`` of each word in the bytes, its ``hash``, and how many each text has."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``STEP`` and of its inverse, from 0 up."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, step, dtype="u8")]) for step in (STEP, pow(STEP, -1, 1 << 64)))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words ``data[start:end]``, which stand in order."""
    out = np.empty(len(start), dtype="u8")
    k = 0
    while k < len(start):
        a = int(start[k])
        stop = max(int(np.searchsorted(end, a + SEGMENT, side="right")), k + 1)
        size = int(end[stop - 1]) - a
        up, down = powers(max(SEGMENT, 1 << size.bit_length()))
        codes = BYTE_CODES[data[a:a + size]]
        codes *= up[:size]
        sums = np.zeros(size + 1, dtype="u8")
        np.cumsum(codes, out=sums[1:])
        first = start[k:stop] - a
        out[k:stop] = (sums[end[k:stop] - a] - sums[first]) * down[first]
        k = stop
    return mixed(out)


def find_words(data: np.ndarray, sizes: Iterable[int], gap: np.ndarray) -> Words:
    """Words between the bytes marked in ``gap``, for texts of ``sizes`` bytes that stand one after the other.

    Every text has to end in a gap.
    """
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    ends = np.searchsorted(start, np.cumsum(np.fromiter(sizes, dtype="i8")))
    return Words(start, end, hashes(data, start, end), np.diff(ends, prepend=0))


def slices(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of texts with about ``size`` bytes, or one longer text."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(first, k)
            first, held = k, 0
        held += len(text) + 1
    if first < len(texts):
        yield slice(first, len(texts))
