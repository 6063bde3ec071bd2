"""Scores, counts and benchmark passages of single texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendero.llm.decontamination import cut_words, find_passages, plain_words, remove_passages
from tendero.llm.language import fit_languages, predict_languages
from tendero.llm.lattice import piece_lattice
from tendero.llm.likelihood import score_texts
from tendero.llm.phrase_index import PhraseIndex
from tendero.llm.quality import keep_good_documents, quality_scores
from tendero.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    with open(model_file, "rb") as file:
        return file.read()


def test_phrase_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 4, 500)
    index = PhraseIndex(words)
    phrases = np.array([[a, b, c] for a in range(5) for b in range(5) for c in range(5)])
    found = set(zip(*map(np.ndarray.tolist, index.find(phrases)), strict=True))
    expected = {
        (n, at) for n, p in enumerate(phrases) if (p > 0).all() for at in range(498) if (words[at : at + 3] == p).all()
    }
    assert found == expected


def test_passages_match_brute_force(spark, docs, rows, odd_docs, no_docs):
    texts = {r[0]: r[1] for r in rows}
    passage = " ".join(texts[5].split()[10:25])
    items = [("a", passage.upper()), ("b", "One!"), ("c", None), ("d", "... "), ("e", "not in any text")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in find_passages(docs, bench, "s", "i", "n").collect()}
    assert [(x.start, x.stop) for x in found[5].s] == [(10, 25)] and found[5].i == ["a"]
    assert found[303].i == found[304].i == ["b"]
    assert {k for k, r in found.items() if r.s} == {5, 303, 304}
    assert all(r.n == len(plain_words(texts[k])) for k, r in found.items())
    clean = remove_passages(odd_docs, bench)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    after = {r.doc_id: r for r in clean.collect()}
    assert len(after[5].text.split()) == len(texts[5].split()) - 15 and after[5].n_chars == len(after[5].text)
    assert all(after[k].text == t for k, t in texts.items() if k not in (5, 303, 304))
    assert remove_passages(no_docs, bench).count() == remove_passages(no_docs, bench.limit(0)).count() == 0
    assert cut_words("Ab, cd; ef gh.", [(1, 3)]) == "Ab,  gh."


def test_quality_rejects_junk(spark, docs, odd_docs, no_docs):
    junk = docs.where("doc_id < 20").select(
        (F.col("doc_id") + 1000).alias("doc_id"), F.regexp_replace("text", " ", "%% ").alias("text")
    )
    both = docs.select("doc_id", "text").unionAll(junk)
    labels = both.select("doc_id", F.when(F.col("doc_id") < 1000, 1).otherwise(0).alias("quality"))
    scores = quality_scores(both, labels, F.col("doc_id") % 2 == 0).collect()
    wrong = [r.doc_id for r in scores if r.predicted != (r.doc_id < 1000)]
    assert not wrong and all(0 <= r.score <= 1 for r in scores)
    # Without labels of both classes nothing can be told apart.
    assert {r.score for r in quality_scores(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert keep_good_documents(odd_docs, labels).count() == odd_docs.count()
    assert keep_good_documents(no_docs, labels).count() == 0


def test_token_counts_are_cached(odd_docs, no_docs, model_file, tmp_path):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    cache = str(tmp_path / "cache")
    assert count_tokens(no_docs, model_file, cache).count() == 0
    for _ in range(2):
        counted = count_tokens(odd_docs, model_file, cache).collect()
        assert len(counted) == odd_docs.count()
        assert all(r.n_tokens == len(pieces.encode(r.text or "")) for r in counted)
        stored = odd_docs.sparkSession.read.parquet(cache)
        assert stored.count() == stored.distinct().count() == len({r.text or "" for r in counted})


def test_lattice_sums_all_segmentations(vocabulary):
    lattice = piece_lattice(vocabulary)
    weights = lattice.prior()
    numbers = {piece: n for n, piece in enumerate(lattice.pieces)}

    def total(text):
        if not text:
            return 1.0
        return sum(weights[numbers[text[:n]]] * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in numbers)

    words = ["hello".encode(), "straße".encode(), b"x", "日本".encode()]
    found = lattice.log_probabilities(words, weights[:, None])[:, 0]
    assert np.allclose(found, [math.log(total(b" " + w)) for w in words])

    # Words of many parts, whose pieces cross the places between them, against a plain recursion.
    long = ["straßenbahn" * 20, "東京都の天気は晴れ" * 12, "a" * 64, "internationalisation" * 7]
    texts = [w.encode() for w in long] + words
    longest = max(map(len, lattice.pieces))
    both = np.stack([weights, np.roll(weights, 1)], axis=1)
    for column, found in enumerate(lattice.log_probabilities(texts, both).T):
        for word, log in zip(texts, found, strict=True):
            reached = [0.0]
            for stop in range(1, len(word) + 2):
                ways = [
                    reached[start] + math.log(both[numbers[piece], column])
                    for start in range(max(0, stop - longest), stop)
                    if (piece := (b" " + word)[start:stop]) in numbers
                ]
                reached.append(np.logaddexp.reduce(ways))
            assert math.isclose(reached[-1], log, rel_tol=1e-9)
    counts = np.arange(1.0, len(texts) + 1)
    together = lattice.expected(texts, counts, weights)
    assert np.allclose(together, sum(n * lattice.expected([w], np.ones(1), weights) for n, w in zip(counts, texts, strict=True)))

    pieces = lattice.expected([b"a" * 300], np.ones(1), weights)
    lengths = np.array([len(p) for p in lattice.pieces])
    assert math.isclose((pieces * lengths).sum(), 301)


def test_likelihood_matches_plain_counts(docs, rows, odd_docs, no_docs, vocabulary):
    held = F.col("doc_id") % 4 == 0
    found = score_texts(docs.select("doc_id", "text", held.alias("held_out")), vocabulary).collect()
    words = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(w for k, ws in words.items() if k % 4 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]))
        assert r.train_tokens == total and math.isclose(r.base_score, base, rel_tol=1e-9) and -1e9 < r.score < 0
    assert score_texts(no_docs.select("doc_id", "text", F.lit(True).alias("held_out")), vocabulary).count() == 0
    odd = score_texts(odd_docs.select("doc_id", "text", F.lit(True).alias("held_out")), vocabulary)
    assert odd.where("score < 0").count() == odd_docs.count()


def test_languages(spark, odd_docs, vocabulary):
    texts = [("en", "the house and the garden of this old town"), ("de", "das Haus und der Garten in dieser alten Stadt")]
    known = spark.createDataFrame([(n, t, lang) for n, (lang, t) in enumerate(texts * 5)], "doc_id long, text string, lang string")
    model = fit_languages(known, vocabulary)
    asked = [(1, "the town and the house"), (2, "die Stadt und das Haus"), (3, None), (4, "12 + 7"), (5, "")]
    found = predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert predict_languages(odd_docs, model).count() == odd_docs.count()
    nothing = fit_languages(known.limit(0), vocabulary)
    assert {r.lang_pred for r in predict_languages(odd_docs, nothing).collect()} == {"und"}
