"""Word shingles of documents as sets of 64-bit hashes, and their SetSketch registers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedhouse.llm.buffers import SLICE_BYTES, TextSlice

#: Registers lie in bands of ``BAND_ROWS``; documents that agree on a whole band are compared. With a similarity of
#: 0.8, the chance to agree on none of 20 bands of 4 is 3 in 100,000, and it falls steeply above.
BANDS, BAND_ROWS = 20, 4
REGISTERS = BANDS * BAND_ROWS
#: Ratio of two neighbouring register steps.
BASE = 1.001

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BYTE_BASE), -1, 1 << 64))
_rng = np.random.default_rng(23)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z as a-z
WORD_FACTORS = _rng.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
REGISTER_SEEDS = _rng.integers(1, 1 << 32, (2, REGISTERS), np.uint32) | np.uint32(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of a 64-bit number, kept for the next slice."""
    held = _powers.get(int(base))
    if held is None or len(held) < count:
        steps = np.full(max(count, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        held = np.cumprod(steps, dtype=np.uint64)
        if count <= SLICE_BYTES:
            _powers[int(base)] = held
    return held[:count]


class Shingles(NamedTuple):
    """Different shingles of a slice's documents: their hashes, sorted within each document, and where each one starts."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def shingle_sets(part: TextSlice, words: int) -> Shingles:
    """Sets of ``words`` consecutive words; a document with fewer has its whole sequence as one shingle, or none if empty.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    data, documents = part.data, len(part.starts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[part.starts] = edge[part.ends] = True
    at = np.flatnonzero(edge)
    low, high = at[:-1], at[1:]
    real = ~space[low]
    low, high = low[real], high[real]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers(BYTE_BASE, len(data)), dtype=np.uint64)])
    word = mixed((sums[high] - sums[low]) * powers(INVERSE_BASE, len(data))[low])
    count = np.searchsorted(low, part.ends) - np.searchsorted(low, part.starts)
    first = np.cumsum(count) - count
    shingles = np.maximum(count - words + 1, count > 0)
    doc = np.repeat(np.arange(documents), shingles)
    begin = first[doc] + np.arange(len(doc)) - (np.cumsum(shingles) - shingles)[doc]
    length = np.minimum(count, words)[doc]
    h = length.astype(np.uint64)
    word = np.concatenate([word, np.zeros(words, np.uint64)])
    for j in range(words):
        h += np.where(j < length, word[begin + j], np.uint64(0)) * WORD_FACTORS[j]
    h = mixed(h)
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    sizes = np.bincount(doc[new], minlength=documents)
    return Shingles(h[new], np.cumsum(sizes) - sizes, sizes)


def registers(sets: Shingles) -> np.ndarray:
    """SetSketch registers of each set: the steps, ``BASE`` apart, down to the least of its elements' exponential draws.

    Rows of empty sets are 0. Registers of a union are the larger ones of its parts.
    """
    result = np.zeros((len(sets.sizes), REGISTERS), np.uint16)
    filled = np.flatnonzero(sets.sizes)
    if not len(filled):
        return result
    starts = sets.starts[filled]
    low, high = sets.hashes.astype(np.uint32), (sets.hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(REGISTERS):
        draw = (low ^ REGISTER_SEEDS[0, i]) * REGISTER_SEEDS[1, i] + high
        draw ^= draw >> np.uint32(15)
        draw *= np.uint32(0x2C1B3C6D)
        least = (np.minimum.reduceat(draw, starts) + 0.5) / 2.0**32
        result[filled, i] = np.clip(np.floor(1 - np.log(-np.log1p(-least)) / np.log(BASE) + 4000), 1, 65535)
    return result


def bands(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    keys = np.zeros((len(sketches), BANDS), np.uint64)
    for row in range(BAND_ROWS):
        keys = keys * np.uint64(65536) + sketches[:, row::BAND_ROWS]
    return mixed(keys + np.arange(BANDS, dtype=np.uint64) * WORD_FACTORS[0])


def log_likelihood(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of Jaccard similarities (columns) for pairs of sets (rows), from their registers and known sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u

    def above(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p_more, p_less = above(u - v * similarity), above(v - u * similarity)
    equal = np.log(np.maximum(1 - p_more - p_less, 1e-12))
    return more * np.log(p_more) + less * np.log(p_less) + (a.shape[1] - more - less) * equal


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair, to 0.01."""
    grid = np.linspace(0, 1, 101)
    return grid[log_likelihood(a, b, size_a, size_b, grid).argmax(axis=1)]


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the most likely similarity of each pair is at least ``similarity``: the likelihood still rises there."""
    below, at = log_likelihood(a, b, size_a, size_b, np.array([similarity - 0.01, similarity])).T
    return at >= below
