"""An FM-index over many short sequences of symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Every so many-th position of a sequence keeps its place, besides the first one.
SAMPLE_EVERY = 8


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit level after another."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.bits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (symbols >> bit) & 1
            self.ones.append(np.append(0, np.cumsum(one)))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(before)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            one = (symbol >> bit) & 1 == 1
            before = np.where(one, zeros + ones[before], before - ones[before])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return before - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Each 0 ends a sequence; ends differ, in their order."""
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    width = 1
    while True:
        following = np.zeros(len(rank), dtype=np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (int(following.max()) + 1) + following
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.append(0, np.cumsum(sorted_key[1:] != sorted_key[:-1]))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = new
        if new[-1] == len(order) - 1:
            return order
        width *= 2


class FMIndex:
    """Sequences of symbols from 1 on, each ended by a 0, joined in one array that is not empty."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        places = suffix_order(symbols)
        self.before = symbols[places - 1]
        self.before[places == 0] = 0
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=largest + 1)))
        self.ranks = WaveletMatrix(self.before, largest)
        kept = (places % SAMPLE_EVERY == 0) | (self.before == 0)
        self.kept = kept
        self.kept_before = np.cumsum(kept) - kept
        self.kept_places = places[kept]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, row)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of equally long patterns (one per row): pattern numbers and positions."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.before), dtype=np.int64)
        alive = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            symbol = column[alive]
            low, high = self._back(symbol, low), self._back(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        pattern = np.repeat(alive, counts)
        row = np.repeat(low - np.append(0, np.cumsum(counts)[:-1])[:len(low)], counts) + np.arange(counts.sum())
        return pattern, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of index rows: step back until a row with a kept position, and add the steps."""
        place = np.zeros(len(row), dtype=np.int64)
        open_ = np.arange(len(row))
        steps = 0
        while len(open_):
            done = self.kept[row]
            place[open_[done]] = self.kept_places[self.kept_before[row[done]]] + steps
            open_, row = open_[~done], row[~done]
            row = self._back(self.before[row], row)
            steps += 1
        return place
