"""Packing, sharding, mixing and the whole pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from tendero.llm.jaccard import keep_one_of_each_family
from tendero.llm.mixing import mix_documents, source_targets
from tendero.llm.packing import best_fit
from tendero.llm.quality import keep_good_documents
from tendero.llm.sharding import shard_documents


def test_best_fit_matches_a_plain_search():
    sizes = np.random.default_rng(5).integers(1, 60, 3000)
    free: list[int] = []
    for size in sorted(sizes.tolist(), reverse=True):
        fitting = [space for space in free if space >= size]
        if fitting:
            free[free.index(min(fitting))] -= size
        else:
            free.append(100 - size)
    placed = best_fit(sizes, 100)
    filled = np.bincount(placed, sizes)
    assert filled.max() <= 100 and sorted(100 - filled) == sorted(free)


def test_equal_texts_share_a_shard(odd_docs, no_docs):
    dealt = shard_documents(odd_docs, 5)
    assert sorted(dealt.columns) == sorted(odd_docs.columns) and dealt.count() == odd_docs.count()
    shards = defaultdict(set)
    for r in dealt.collect():
        shards[r.text or ""].add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and {s for x in shards.values() for s in x} == set(range(5))
    assert shard_documents(no_docs, 5).count() == 0


def test_targets_share_what_full_sources_leave(spark):
    sizes = [("a", 10, 1), ("b", 100, 1), ("c", 100, 1), (None, 0, 1)]
    found = source_targets(spark.createDataFrame(sizes, "source string, source_size long, rows long")).collect()
    targets = {r.source: round(r.target, 6) for r in found}
    # 315 words: a is full at 20; b would get two thirds of the rest, but is full at 200.
    assert targets == {"a": 20, "b": 196.666667, "c": 98.333333, None: 0}


def test_mix_keeps_rows_whole(spark, docs, rows, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    taken = Counter(r.doc_id for r in mix_documents(docs, labels).collect())
    assert taken == Counter(r.doc_id for r in mix_documents(docs, labels).collect())
    assert max(taken.values()) <= 2
    words = {r[0]: len((r[1] or "").split()) for r in rows}
    ratio = sum(words[k] * n for k, n in taken.items()) / sum(words.values())
    assert 1 < ratio <= 2
    assert mix_documents(odd_docs, labels).columns == odd_docs.columns
    assert mix_documents(no_docs, labels).count() == 0


def test_stages_tell_texts_under_one_id_apart(spark, rows):
    """Two documents of one id, one of them junk made up for the test, and columns named like the stages' own."""
    names = "doc_id long, text string, lang string, source string, n_chars long"
    junk = "$$ ## 12 !! @@ == " * 40
    good = [(n, rows[n][1].replace(" ka", ". Ka"), None, "s", None) for n in range(30)]
    bad = [(n + 40, junk + str(n), None, "s", None) for n in range(30)]
    pair = [(500, good[7][1] + " more", None, "s", None), (500, junk + "x", None, "s", None)]
    docs = spark.createDataFrame([(*r, "1", 2, 3) for r in good + bad + pair], names + ", key string, text_key int, copy int")
    labels = spark.createDataFrame([(r[0], int(r[0] < 40)) for r in good + bad], "doc_id long, quality int")
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted((r[0], r[1]) for r in good + pair[:1])
    for frame in (keep_one_of_each_family(docs), mix_documents(docs, labels)):
        assert frame.columns == docs.columns
        assert {(r.key, r.text_key, r.copy) for r in frame.collect()} == {("1", 2, 3)}
