"""Drawing documents that resemble a target, against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tendero.llm.importance import draw, nth_key, resample


def runs(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs: list[tuple], target: list[tuple]) -> dict:
    def buckets(text):
        return [crc32(run.encode()) % 10_000 for run in runs(text)[0]]

    corpus = Counter(b for _, text in docs for b in buckets(text))
    wanted = Counter(b for _, text in target for b in buckets(text))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    scores = {}
    for doc, text in docs:
        held = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in held)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        scores[doc] = len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((-scores[doc][2], doc) for doc, text in docs if runs(text)[1] >= 20)
    ranks = {doc: place for place, (_, doc) in enumerate(able[: 5 * len(able) // 100], 1)}
    return {doc: (*score, ranks.get(doc)) for doc, score in scores.items()}


def test_draw_matches_a_plain_version(spark, rows):
    docs = [(r[0], r[1]) for r in rows] + [(1000 + n, f"{rows[n % 30][1]} more{n} Words-Here") for n in range(200)]
    target = [("a", rows[3][1]), ("b", rows[4][1][:200]), ("c", None)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame(target, "item_id string, text string")
    found = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in draw(frame, wanted).collect()}
    expected = plain_draw(docs, target)
    assert found == expected
    drawn = sorted(doc for doc, score in expected.items() if score[3])
    whole = resample(frame, wanted)
    assert whole.columns == frame.columns and sorted(r.doc_id for r in whole.collect()) == drawn


def test_odd_corpora(spark, odd_docs, no_docs):
    assert draw(odd_docs, no_docs).count() == odd_docs.count()
    assert draw(no_docs, odd_docs).count() == resample(no_docs, odd_docs).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 57, 900])
def test_nth_key_matches_sorting(spark, rows):
    rng = random.Random(rows)
    keys = [(rng.randrange(-5, 5), rng.randrange(3), n) for n in range(rows)]
    frame = spark.createDataFrame(keys, "lost long, id long, row long").repartition(7)
    for wanted in {1, rows // 20 + 1, rows // 2 + 1, rows}:
        assert nth_key(frame, wanted) == sorted(keys)[wanted - 1]
    assert nth_key(frame, 0) is None
