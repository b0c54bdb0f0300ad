"""A run-compressed Burrows-Wheeler index that tells how far each position's text also occurs elsewhere."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


#: Symbols that the first ranks cover; four 16-bit symbols fit one sort key.
FIRST_STEP = 4
#: Different end marks: with the bytes, they fill 16 bits. Texts beyond this number share marks.
END_MARKS = 65_000


def doubled_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 4, 8, 16, ... symbols, until every rank is unique."""
    size, step, ranks = len(symbols), FIRST_STEP, []
    padded = np.concatenate([symbols, np.zeros(FIRST_STEP, np.uint64)])
    key = sum(padded[i : i + size] << np.uint64(16 * (FIRST_STEP - 1 - i)) for i in range(FIRST_STEP))
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        ranks.append(rank)
        if rank[order[-1]] == size - 1:
            return ranks
        key = rank * (size + 1)
        key[:-step] += rank[step:] + 1
        step *= 2


def common_prefix(symbols: np.ndarray, ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the different suffixes at ``a`` and ``b`` share."""
    a, b, shared = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    steps = [(rank, FIRST_STEP << level) for level, rank in enumerate(ranks)][::-1] + [(symbols, 1)] * (FIRST_STEP - 1)
    for names, step in steps:
        names = np.append(names, np.iinfo(names.dtype).max)
        forward = (names[a] == names[b]) * step
        a, b, shared = a + forward, b + forward, shared + forward
    return shared


class RunIndex(NamedTuple):
    """The first and last suffixes of the transform's runs: their places in the text and what they share with the
    suffix before or after them in sorted order."""

    size: int
    heads: np.ndarray
    head_lengths: np.ndarray
    tails: np.ndarray
    tail_lengths: np.ndarray

    @classmethod
    def build(cls, texts: list[bytes]) -> RunIndex:
        """Index texts joined in order, each followed by an end mark.

        Beyond ``END_MARKS`` texts, marks recur, so a match may run over the end of a text.
        """
        joined = np.frombuffer(b"".join(text + b"\xff" for text in texts), np.uint8).astype(np.uint64) + np.uint64(1)
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        joined[ends] = 257 + np.arange(len(texts), dtype=np.uint64) % END_MARKS
        ranks = doubled_ranks(joined)
        order = np.argsort(ranks[-1])
        before = joined[order - 1]
        change = np.flatnonzero(before[1:] != before[:-1]) + 1
        first, last = np.concatenate([[0], change]), np.concatenate([change - 1, [len(order) - 1]])
        head_lengths, tail_lengths = np.zeros(len(first), np.int64), np.zeros(len(last), np.int64)
        head_lengths[1:] = common_prefix(joined, ranks, order[first[1:]], order[first[1:] - 1])
        tail_lengths[:-1] = common_prefix(joined, ranks, order[last[:-1]], order[last[:-1] + 1])
        return cls(len(joined), order[first], head_lengths, order[last], tail_lengths)

    def matching_statistics(self) -> np.ndarray:
        """For each place in the joined texts, the length of the longest match that starts there and also elsewhere.

        Inside a run, a suffix shares one symbol less with its neighbour than the suffix one place earlier did with
        its own, so the lengths at run ends tell all others in one pass over the text.
        """
        result = np.zeros(self.size, np.int64)
        places = np.arange(self.size)
        for known, lengths in ((self.heads, self.head_lengths), (self.tails, self.tail_lengths)):
            reach = np.zeros(self.size, np.int64)
            reach[known] = known + lengths
            source = np.zeros(self.size, np.int64)
            source[known] = known
            np.maximum(result, reach[np.maximum.accumulate(source)] - places, out=result)
        return result
