"""Probability of whole texts under a subword lattice fitted on the corpus itself."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.lattice import WordScores, piece_lattice, reweighted, word_slices
from tendero.llm.tables import read_corpus, saved

# Text that one task counts and scores at a time, on average.
BLOCK_BYTES = 24_000_000


def document_likelihood(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Log10 probability of every document, learned from four fifths of them.

    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``;
    ``held_out`` marks the fifth that taught nothing. ``model_file`` is the
    vocabulary, by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), Path(model_file).read_bytes())


def score_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Score rows of ``(doc_id, text, held_out)``, learning from those not held out.

    Tokens are the words, A to Z in lower case, and one end per text; a null text
    is an empty one, which has only its end. ``base_score`` adds half a count to
    every known word and one unknown one. In ``score``, a token is drawn from the
    counted words or, with the share that words seen once have, spelled anew from
    vocabulary pieces; its probability then sums over all segmentations.

    Texts are counted and scored in blocks of bounded size. Only the distinct
    words of a block meet the corpus counts, never every word of every text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.expr(f"pmod(xxhash64(doc_id, text), {size // BLOCK_BYTES + 1})")
    blocks = docs.select("doc_id", "text", "held_out", block.cast("int").alias("block"))
    held = saved(blocks.groupBy("block").applyInPandas(_count_block, "block int, word binary, n long"), "block-words")
    counts = saved(held.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    ends = docs.where("not held_out").count()

    weights = _fit_pieces(counts, vocabulary)
    words, distinct, once = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)
    ).first()
    total, distinct = words + ends, distinct + (ends > 0)
    fresh = (once + 1) / (total + 1)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(vocabulary)
        for batch in batches:
            spelled = lattice.log_probabilities(batch["word"].to_list(), weights[:, None])[:, 0]
            yield batch.assign(spelled=spelled)

    spelled = saved(counts.mapInPandas(spell, "word binary, n long, spelled double"), "spelled-words")

    def token_scores(n: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Known or not, base score and score of tokens seen ``n`` times."""
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        with np.errstate(divide="ignore"):
            seen = np.log(1 - fresh) + np.log(n / max(total, 1)) if fresh < 1 else np.full(len(n), -np.inf)
        # Half of what is new is the end of a text.
        score = np.logaddexp(seen, np.log(fresh / 2) + spelled) / np.log(10)
        return np.stack([n > 0, base, score], axis=1)

    end = token_scores(np.array([ends]), np.zeros(1))[0]

    def score(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        places = dict(zip(words["word"], range(len(words)), strict=True))
        table = token_scores(words["n"].to_numpy(), words["spelled"].to_numpy())
        scores = WordScores.of(places, table)
        split = list(map(_words, texts["text"]))
        sums = np.concatenate([scores.totals(part) for part in word_slices(split)]) + end
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"].array,
                "held_out": texts["held_out"].array,
                "n_tokens": [len(x) + 1 for x in split],
                "n_known": sums[:, 0].astype(np.int64),
                "train_tokens": total,
                "base_score": sums[:, 1],
                "score": sums[:, 2],
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    looked_up = held.select("block", "word").join(spelled, "word").select("block", "word", "n", "spelled")
    # Every block needs a partner, even one without words.
    return (
        blocks.groupBy("block")
        .cogroup(looked_up.groupBy("block"))
        .applyInPandas(
            score,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
    )


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _count_block(block: pd.DataFrame) -> pd.DataFrame:
    """Distinct words of a block with their counts in the texts to learn from."""
    counts: Counter = Counter()
    for text, held_out in zip(block["text"], block["held_out"], strict=True):
        if held_out:
            counts.update(dict.fromkeys(_words(text), 0))
        else:
            counts.update(_words(text))
    return pd.DataFrame({"block": block["block"].iloc[0], "word": list(counts), "n": list(counts.values())})


def _fit_pieces(counts: DataFrame, vocabulary: bytes) -> np.ndarray:
    """Piece probabilities after one expectation step from the vocabulary's own scores."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(vocabulary)
        prior = lattice.prior()
        found = np.zeros(len(prior))
        for batch in batches:
            # Words are spelled when they are new, so each counts once.
            found += lattice.expected(batch["word"].to_list(), np.ones(len(batch)), prior)
        pieces = np.flatnonzero(found)
        yield pd.DataFrame({"piece": pieces, "n": found[pieces]})

    # At most one row per vocabulary piece reaches the driver.
    sums = counts.where("n > 0").mapInPandas(expect, "piece long, n double").groupBy("piece").agg(F.sum("n"))
    prior = piece_lattice(vocabulary).prior()
    expected = np.zeros(len(prior))
    for piece, n in sums.toLocalIterator():
        expected[piece] = n
    return reweighted(prior, expected)
