"""Language identification by piece probabilities summed over all segmentations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.lattice import WordScores, piece_lattice, reweighted, word_slices
from tendero.llm.quality import held_out
from tendero.llm.tables import read_corpus, saved

UNKNOWN = "und"
# Documents per language that the model is fitted on, on average.
FIT_DOCUMENTS = 2000


def document_languages(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    ``(doc_id, held_out, lang_pred, score)``; ``model_file`` is the vocabulary, by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_corpus(spark, data_dir)
    known = docs.where(~held_out("doc_id")).select("doc_id", "text", "lang")
    model = fit_languages(known, Path(model_file).read_bytes())
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


class LanguageModel:
    """A fixed vocabulary with each language's piece probabilities."""

    def __init__(self, vocabulary: bytes, weights: dict[str, np.ndarray]):
        self.vocabulary = vocabulary
        self.languages = sorted(weights)
        self.weights = np.array([weights[x] for x in self.languages]).T


def fit_languages(known: DataFrame, vocabulary: bytes) -> LanguageModel:
    """Learn from ``(doc_id, text, lang)``: about ``FIT_DOCUMENTS`` documents a language.

    The sample is drawn by a hash of the id. Rows with a null language or text
    teach nothing. The probabilities come from one expectation step over the
    sampled words, weighted by the scores that the vocabulary brings.
    """
    known = known.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.expr("pmod(xxhash64(doc_id, 'fit'), 1000000) / 1e6")
    chosen = known.join(F.broadcast(sizes), "lang").where(draw < FIT_DOCUMENTS / F.col("n"))
    words = saved(
        chosen.select("lang", "text")
        .mapInPandas(_count_words, "lang string, word binary, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n")),
        "language-words",
    )

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(vocabulary)
        prior = lattice.prior()
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                found = lattice.expected(rows["word"].to_list(), rows["n"].to_numpy(), prior)
                pieces = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "piece": pieces, "n": found[pieces]})

    # At most one row per language and vocabulary piece reaches the driver.
    sums = (
        words.repartition(words.sparkSession.sparkContext.defaultParallelism)
        .mapInPandas(expect, "lang string, piece long, n double")
        .groupBy("lang", "piece")
        .agg(F.sum("n").alias("n"))
    )
    prior = piece_lattice(vocabulary).prior()
    expected: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(prior)))
    for lang, piece, n in sums.toLocalIterator():
        expected[lang][piece] = n
    return LanguageModel(vocabulary, {lang: reweighted(prior, found) for lang, found in expected.items()})


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            counts: Counter = Counter()
            for text in rows["text"]:
                counts.update(_words(text))
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``(doc_id, text)``.

    The language whose pieces make the whole text likeliest, and its share of the
    summed likelihoods. Null texts and texts without a letter are ``und`` with
    score 0, as is everything if no language was learned. Ties go to the first
    language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        lattice = piece_lattice(model.vocabulary)
        scores = WordScores(lambda words: lattice.log_probabilities(words, model.weights))
        for batch in batches:
            lettered = [bool(t) and any(map(str.isalpha, t)) for t in batch["text"]]
            known = np.array(lettered, bool) & bool(model.languages)
            out = pd.DataFrame({"doc_id": batch["doc_id"].array, "lang_pred": UNKNOWN, "score": 0.0})
            if known.any():
                texts = map(_words, batch["text"][known])
                totals = np.concatenate([scores.totals(part) for part in word_slices(texts)])
                best = totals.argmax(axis=1)
                out.loc[known, "lang_pred"] = np.array(model.languages, object)[best]
                out.loc[known, "score"] = 1 / np.exp(totals - totals.max(axis=1)[:, None]).sum(axis=1)
            yield out

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInPandas(predict, kinds)
