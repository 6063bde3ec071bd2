"""Word probabilities summed over all segmentations into the pieces of a fixed vocabulary."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

_SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Positions of a word whose pieces are looked up at once; bounds the memory that a very long word takes.
PART = 64
# Bytes of words handled at once, for one model; bounds the memory of a call.
CELLS = 400_000

# Distinct words whose scores a task remembers.
REMEMBERED = 400_000

Arc = tuple[int, int, np.ndarray, np.ndarray]


class PieceLattice:
    """The lattice of ways to write words with vocabulary pieces.

    A word is a blank and its bytes. Pieces with a leading blank only start a
    word; each single byte is a piece, so every word has at least one
    segmentation. With piece probabilities that sum to one, the probabilities of
    all words sum to one at most.

    Many words are handled together: for every start and length one lookup tells
    which words have a piece there.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        scores: dict[bytes, float] = {bytes([b]): 0.0 for b in range(256)}
        for number in range(table.get_piece_size()):
            piece = table.id_to_piece(number)
            if table.is_control(number) or table.is_unknown(number) or table.is_byte(number):
                continue
            if _SPACE not in piece[1:]:
                scores[piece.replace(_SPACE, " ").encode()] = table.get_score(number)
        self.pieces = list(scores)
        self.scores = np.array(list(scores.values()))
        # By length: sorted hashes of the pieces and their numbers, and of all beginnings of longer ones.
        hashed, begun = defaultdict(list), defaultdict(set)
        for number, piece in enumerate(self.pieces):
            value = 0
            for length, byte in enumerate(piece, 1):
                value = (value * int(_STEP) + byte + 1) % (1 << 64)
                begun[length].add(value)
            hashed[len(piece)].append((value, number))
        self.longest = max(begun)
        self.begun = {n: np.array(sorted(x), np.uint64) for n, x in begun.items()}
        self.numbers = {}
        for length, values in self.begun.items():
            self.numbers[length] = np.full(len(values), -1)
            for value, number in hashed[length]:
                self.numbers[length][np.searchsorted(values, np.uint64(value))] = number

    def prior(self) -> np.ndarray:
        """Probabilities from the vocabulary's own scores, which rank pieces by frequency."""
        ranks = np.argsort(np.argsort(-self.scores, kind="stable"))
        weights = 1 / (ranks + 10.0)
        return weights / weights.sum()

    def log_probabilities(self, words: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability under each column of ``weights``."""
        logs, found = np.log(weights), np.zeros((len(words), weights.shape[1]))
        for owners, data, lengths in _blocks(words, CELLS // max(weights.shape[1], 1)):
            for first, _, reached in self._forward(data, lengths, logs):
                ended = np.flatnonzero((lengths > first) & (lengths <= first + PART))
                found[owners[ended]] = reached[lengths[ended] - first, ended]
        return found

    def expected(self, words: Sequence[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the counted words, over all segmentations."""
        logs, found = np.log(weights)[:, None], np.zeros(len(weights))
        for owners, data, lengths in _blocks(words, CELLS):
            width = data.shape[1]
            reached = np.empty((width + 1, len(data)))
            arcs: list[Arc] = []
            for first, arcs, part in self._forward(data, lengths, logs):
                reached[first : first + len(part)] = part[:, :, 0]
            # What each position passes on to the pieces that end there.
            through = np.zeros((width + 1, len(data)))
            through[lengths, np.arange(len(data))] = counts[owners]
            for first in reversed(range(0, width, PART)):
                # The pieces of the last part are still at hand.
                if first + PART < width:
                    arcs = self._arcs(data, lengths, first)
                for start, stop, rows, pieces in reversed(arcs):
                    ratio = np.exp(reached[start, rows] + logs[pieces, 0] - reached[stop, rows])
                    share = through[stop, rows] * ratio
                    through[start, rows] += share
                    found += np.bincount(pieces, share, len(found))
        return found

    def _forward(
        self, data: np.ndarray, lengths: np.ndarray, logs: np.ndarray
    ) -> Iterator[tuple[int, list[Arc], np.ndarray]]:
        """Log of the summed probability of all ways to reach each position, per row and model.

        Comes in parts of ``PART`` starts, each with its first position and its arcs.
        Beyond these starts a part holds what reaches the positions that its pieces
        end at, which the next part goes on from.
        """
        width, ahead = data.shape[1], np.zeros((1, len(data), logs.shape[1]))
        for first in range(0, width, PART):
            reached = np.full((min(PART + self.longest, width - first) + 1, *ahead.shape[1:]), -np.inf)
            reached[: len(ahead)] = ahead
            arcs = self._arcs(data, lengths, first)
            for start, stop, rows, pieces in arcs:
                stop -= first
                reached[stop, rows] = np.logaddexp(reached[stop, rows], reached[start - first, rows] + logs[pieces])
            yield first, arcs, reached
            ahead = reached[PART:]

    def _arcs(self, data: np.ndarray, lengths: np.ndarray, first: int) -> list[Arc]:
        """``(start, stop, rows, pieces)`` in order of ``start``: the rows with a piece there."""
        arcs, width = [], data.shape[1]
        columns = np.ascontiguousarray(data[:, first : first + PART + self.longest].T).astype(np.uint64) + np.uint64(1)
        for start in range(first, min(first + PART, width)):
            # Rows are in order of length.
            rows = np.arange(np.searchsorted(lengths, start, side="right"), len(data))
            value = np.zeros(len(rows), np.uint64)
            for stop in range(start + 1, min(start + self.longest, width) + 1):
                value = value * _STEP + columns[stop - first - 1][rows]
                begun = self.begun[stop - start]
                at = np.minimum(np.searchsorted(begun, value), len(begun) - 1)
                alive = (begun[at] == value) & (lengths[rows] >= stop)
                rows, value, at = rows[alive], value[alive], at[alive]
                if not len(rows):
                    break
                pieces = self.numbers[stop - start][at]
                whole = pieces >= 0
                if whole.any():
                    arcs.append((start, stop, rows[whole], pieces[whole]))
        return arcs


def _blocks(words: Sequence[bytes], cells: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words in order of length, in tables of about ``cells`` bytes: their places, bytes and lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(lengths, kind="stable")
    while len(order):
        sizes = lengths[order] * np.arange(1, len(order) + 1)
        owners, order = np.split(order, [max(np.searchsorted(sizes, cells, side="right"), 1)])
        width = lengths[owners[-1]]
        table = b"".join([(b" " + words[owner]).ljust(width, b" ") for owner in owners])
        yield owners, np.frombuffer(table, np.uint8).reshape(-1, width), lengths[owners]


@lru_cache(maxsize=1)
def piece_lattice(model: bytes) -> PieceLattice:
    """The lattice of a vocabulary file's content, built once per Python process."""
    return PieceLattice(model)


class WordScores:
    """Scores of words, computed for many new words at once and remembered."""

    def __init__(self, score: Callable[[list[bytes]], np.ndarray]):
        self.score = score
        self.places: dict[bytes, int] = {}
        self.table: np.ndarray | None = None

    @classmethod
    def of(cls, places: dict[bytes, int], table: np.ndarray) -> WordScores:
        """Scores that are all known: the table's rows, found by word."""
        scores = cls(lambda words: np.empty((0, table.shape[1])))
        scores.places, scores.table = places, table
        return scores

    def totals(self, texts: list[list[bytes]]) -> np.ndarray:
        """Summed scores of the words of each text, one row per text."""
        fresh = list({word for words in texts for word in words if word not in self.places})
        if fresh and len(self.places) > REMEMBERED:
            self.places, self.table = {}, None
            fresh = list({word for words in texts for word in words})
        if fresh or self.table is None:
            scores = self.score(fresh)
            self.places.update((word, place) for place, word in enumerate(fresh, len(self.places)))
            self.table = scores if self.table is None else np.concatenate([self.table, scores])
        place = self.places.__getitem__
        return np.array([self.table[np.fromiter(map(place, ws), np.int64, len(ws))].sum(axis=0) for ws in texts])


def word_slices(texts: Iterable[list[bytes]], most: int = 500_000) -> Iterator[list[list[bytes]]]:
    """Neighbouring texts in lists of about ``most`` words."""
    held, size = [], 0
    for words in texts:
        held.append(words)
        size += len(words)
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def reweighted(prior: np.ndarray, expected: np.ndarray, strength: float = 100.0) -> np.ndarray:
    """Probabilities from expected counts, with the prior as ``strength`` further pieces."""
    weights = prior * strength + expected
    return weights / weights.sum()
