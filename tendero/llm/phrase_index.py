"""A compressed full-text index over word numbers that finds many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class PhraseIndex:
    """FM-index of a sequence of word numbers; 0 separates texts and matches nothing.

    ``find`` runs the backward search of all phrases together: every step narrows
    each phrase's range of suffixes by two ranks in the wavelet matrix of the
    transformed sequence. Occurrences are located by walking back to a sampled
    suffix.
    """

    def __init__(self, words: np.ndarray):
        words = np.concatenate([[0], words, [0]]).astype(np.int64)
        suffixes = _sorted_suffixes(words)
        last = words[suffixes - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(words))])
        self.levels = []
        for bit in range(int(words.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        # A walk stops at a text's first word at the latest, so it never meets a separator.
        sampled = (suffixes % SAMPLE == 0) | (words[suffixes - 1] == 0)
        self.sampled = sampled
        self.samples = np.cumsum(sampled) - 1
        self.positions = suffixes[sampled] - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases (rows): phrase numbers and positions."""
        known = (phrases > 0).all(axis=1) & (phrases < len(self.starts) - 1).all(axis=1)
        which = np.flatnonzero(known)
        low = np.zeros(len(which), np.int64)
        high = np.full(len(which), self.starts[-1])
        for column in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[which, column]
            low, high = self._step(word, low), self._step(word, high)
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self._locate(rows)

    def _step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First suffix that starts with ``word`` followed by a suffix from ``row`` on."""
        first = np.zeros(len(row), np.int64)
        for bit, ones, zeros in self.levels:
            up = (word >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            first = np.where(up, zeros + ones[first], first - ones[first])
        return self.starts[word] + row - first

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        steps = 0
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.positions[self.samples[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            rows = self._step(self._word_before(rows), rows)
            steps += 1
        return found

    def _word_before(self, rows: np.ndarray) -> np.ndarray:
        word = np.zeros(len(rows), np.int64)
        for bit, ones, zeros in self.levels:
            up = ones[rows + 1] - ones[rows]
            word |= up << bit
            rows = np.where(up == 1, zeros + ones[rows], rows - ones[rows])
        return word


def _sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; separators sort by place, which keeps it short."""
    n = len(words)
    gaps = words == 0
    rank = words + gaps.sum()
    rank[gaps] = np.arange(gaps.sum())
    width = 1
    while True:
        following = np.concatenate([rank[width:], np.zeros(min(width, n), np.int64)])[:n]
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        width *= 2
        if fresh[-1] == n - 1:
            return order
