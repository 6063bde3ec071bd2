"""Document quality by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.tables import read_corpus, saved

# Documents below this score are rejected.
GOOD = 0.7
# Weight of the diagonal in each class covariance, and variance added to it.
SHRINKAGE = 0.1
FLOOR = 1e-3

STATISTICS = (
    "word_length",
    "variety",
    "line_variety",
    "capitals",
    "symbols",
    "odd_symbols",
    "digits",
    "symbol_words",
    "blanks",
)
_FIELDS = ", ".join(f"{name} double" for name in STATISTICS)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _BLANK)
_USUAL = np.isin(_BYTES, list(b".,;:?'\"-()"))
_TRAILING = b"!#$%&*+/<=>@[\\]^_`{|}~"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones.

    ``(doc_id, held_out, score, predicted)``; ``held_out`` marks the quarter whose
    labels were not used.
    """
    docs = read_corpus(spark, data_dir)
    scored = quality_scores(docs, read_corpus(spark, data_dir, "labels"), ~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns, without those predicted to be of low quality.

    Different texts under one ``doc_id`` are judged apart. Rows without an id stay.
    """
    scored = quality_scores(docs, labels, ~held_out("doc_id"))
    bad = scored.where("predicted = 0").select("doc_id", "text_key").distinct()
    same = (F.col("d.doc_id") == F.col("b.doc_id")) & (F.xxhash64("d.text") == F.col("b.text_key"))
    return docs.alias("d").join(bad.alias("b"), same, "left_anti")


def held_out(column: str) -> F.Column:
    """True for the quarter of ids whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: F.Column) -> DataFrame:
    """``(doc_id, text_key, score, predicted)`` for every row of ``docs``; ``text_key`` is a hash of its text.

    ``score`` is the probability of label 1, from 0 to 1; ``predicted`` is 1 from
    a score of 0.7. Only the text is an input of the score. ``labels`` has
    ``(doc_id, quality)``; ``learn_from`` picks the label rows to learn from, all
    of which are used. Null labels are ignored. Null and empty texts are scored
    like any other text, by their zero statistics. With one class or none among
    the labels, every score is the share of label 1 (0.5 without labels).
    """
    stats = saved(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInPandas(
            _describe, f"doc_id long, text_key long, {_FIELDS}"
        ),
        "text-statistics",
    )
    chosen = labels.where(learn_from & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    model = fit(stats.join(chosen, "doc_id"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.probability(batch[list(STATISTICS)].to_numpy())
            good = (scores >= GOOD).astype(np.int32)
            keys = {"doc_id": batch["doc_id"].astype("Int64"), "text_key": batch["text_key"]}
            yield pd.DataFrame(keys | {"score": scores, "predicted": good})

    return stats.mapInPandas(score, "doc_id long, text_key long, score double, predicted int")


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = pd.DataFrame([text_statistics(t) for t in batch["text"]], columns=list(STATISTICS), dtype="float64")
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
        out.insert(1, "text_key", batch["text_key"].array)
        yield out


def text_statistics(text: str | None) -> list[float]:
    """The statistics of a whole text, on log scales that make their spread even.

    Each share starts from a few letters or words of ordinary prose, so that a
    short text is not judged by one odd character.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [x for x in data.splitlines() if x.strip()]
    n, letters = len(words), counts[_UPPER | _LOWER].sum()
    full = len(data) - counts[_BLANK].sum()

    def log_share(part: float, whole: float, usual: float, start: int = 100) -> float:
        return float(np.log((part + usual * start) / (whole + start)))

    return [
        float(np.log((full + 110) / (n + 20))),
        float((np.log1p(len(set(words))) + 3) / (np.log1p(n) + 3)),
        float(np.log((len(set(lines)) + 5) / (len(lines) + 5))),
        log_share(counts[_UPPER].sum(), letters, 0.03),
        log_share(counts[_SYMBOL].sum(), full, 0.03),
        log_share(counts[_SYMBOL & ~_USUAL].sum(), full, 0.002),
        log_share(counts[_DIGIT].sum(), full, 0.005),
        log_share(sum(w[-1] in _TRAILING for w in words), n, 0.005, 20),
        log_share(max(counts[_BLANK].sum() - n, 0), full, 0.002),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Class shares, means and inverse Cholesky factors of the class covariances."""

    shares: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not len(self.means):
            return np.full(len(rows), self.shares[1])
        logs = []
        for share, mean, factor in zip(self.shares, self.means, self.factors, strict=True):
            distance = (((rows - mean) @ factor.T) ** 2).sum(axis=1)
            logs.append(np.log(share) + np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit on ``(quality, statistics...)`` from sums that Spark adds up per class."""
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[: i + 1]]
    sums = (
        labelled.groupBy("quality")
        .agg(
            F.count("*"),
            F.array(*[F.sum(name) for name in STATISTICS]),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]),
        )
        .orderBy("quality")
        .collect()
    )
    if len(sums) < 2:
        share = float(sums[0][0]) if sums else 0.5
        return Discriminant(np.array([1 - share, share]), np.empty(0), np.empty(0))
    means, factors = [], []
    for _, n, totals, products in sums:
        mean = np.array(totals) / n
        square = np.zeros((len(mean), len(mean)))
        square[np.tril_indices(len(mean))] = np.array(products) / n
        square = square + np.tril(square, -1).T
        spread = square - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(spread), 0) + FLOOR)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * diagonal + FLOOR * np.eye(len(mean))
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(spread)))
    counts = np.array([row[1] for row in sums], float)
    return Discriminant(counts / counts.sum(), np.array(means), np.array(factors))
