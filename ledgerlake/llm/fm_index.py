"""An FM-index over a sequence of numbers: finds phrases from their last symbol to their first."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text one suffix position is stored.
SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    order = np.argsort(text, kind="stable")
    rank = np.empty(len(text), np.int64)
    length = 1
    key = text.astype(np.int64)
    while True:
        ranked = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if not len(text) or rank[order[-1]] == len(text) - 1:
            return order
        following = np.zeros(len(text), np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        length *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for many questions at once."""

    def __init__(self, symbols: np.ndarray):
        self.ones, self.zeros = [], []
        self.levels = range(max(int(symbols.max(initial=0)).bit_length(), 1))[::-1]
        for level in self.levels:
            bits = (symbols >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            self.zeros.append(len(bits) - self.ones[-1][-1])
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        begin = np.zeros(len(places), np.int64)
        for level, ones, zeros in zip(self.levels, self.ones, self.zeros):
            right = (symbols >> level & 1).astype(bool)
            places = np.where(right, zeros + ones[places], places - ones[places])
            begin = np.where(right, zeros + ones[begin], begin - ones[begin])
        return places - begin


class FMIndex:
    """Index of ``text``, numbers from 1 up; 0 may separate parts."""

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0)  # the end must be unlike all else, or walks past it go astray
        places = suffix_array(text)
        self.last = text[places - 1]  # the symbol before each sorted suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletMatrix(self.last)
        self.sampled = places % SAMPLE == 0
        self.sample = places[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence.

        Each row of ``phrases`` ends in the last column; shorter ones are
        filled with 0 from the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        phrases = np.where(phrases > 0, phrases + 1, 0)
        phrases = np.where(phrases < len(self.before) - 1, phrases, -1)  # symbols that the text lacks
        high[(phrases < 0).any(axis=1)] = 0
        for column in range(phrases.shape[1])[::-1]:
            live = np.flatnonzero((low < high) & (phrases[:, column] > 0))
            symbol = phrases[live, column]
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks.rank(symbol, high[live])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return phrase, self._positions(row)

    def _positions(self, row: np.ndarray) -> np.ndarray:
        """Walk each row back through the text to the nearest stored position."""
        position = np.zeros(len(row), np.int64)
        left = np.arange(len(row))
        steps = 0
        while len(left):
            known = self.sampled[row]
            position[left[known]] = self.sample[self.sample_at[row[known]]] + steps
            left, row = left[~known], row[~known]
            symbol = self.last[row]
            row = self.before[symbol] + self.ranks.rank(symbol, row)
            steps += 1
        return position
