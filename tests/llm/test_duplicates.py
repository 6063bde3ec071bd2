"""Near-duplicate documents, lines and vectors against brute force."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tendero.llm.filters import join_few
from tendero.llm.jaccard import keep_one_of_each_family, near_duplicates
from tendero.llm.vectors import near_vectors
from tendero.operators.components import connected_components


def groups(nodes, linked):
    """Smallest reachable node of each node, by plain union."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def word_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(20)] + [(100, n) for n in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 0 for n in range(21)} | {n: 100 for n in range(100, 130)}


def test_families_match_brute_force(docs, rows):
    sets = {r[0]: word_shingles(r[1]) for r in rows}
    linked = [
        (a, b) for a, b in combinations(sets, 2) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, linked)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), expected[k]) for k in sets}
    assert len({v for _, v in found.values()}) < len(found) - 20


def test_a_join_with_many_keys_takes_little_memory_here(spark):
    keys = spark.range(1_000_000).select((F.col("id") * 3).alias("id"))
    tracemalloc.start()
    joined = join_few(spark.range(3000), keys, "id")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert joined.count() == 1000
    assert peak < 16e6


def test_one_of_each_family_stays(odd_docs, no_docs):
    kept = keep_one_of_each_family(odd_docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == odd_docs.columns
    assert len(ids) == len(set(ids)) and {0, 1, 2, 3, 300, 301, None} <= set(ids) and not {100, 205, 304} & set(ids)
    assert keep_one_of_each_family(no_docs).count() == 0


def test_different_texts_under_one_id_stay(spark, rows):
    texts = {r[0]: r[1] for r in rows}
    # Document 5 has a copy of document 3, a text of its own, and that text again.
    pairs = [(3, texts[3]), (5, texts[3]), (5, texts[4]), (5, texts[4]), (6, texts[6]), (6, texts[7])]
    kept = keep_one_of_each_family(spark.createDataFrame(pairs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(3, texts[3]), (5, texts[4]), (6, texts[6]), (6, texts[7])])


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[n % 12] + 0.15 * rng.standard_normal(16)).tolist() for n in range(300)]
    vectors += [vectors[0]] * 40
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = near_vectors(table).orderBy("vec_id").collect()
    links = np.array([r.n_links for r in found])
    assert (links[:340] <= near.sum(axis=1)).all() and links.sum() >= 0.95 * near.sum()
    assert [(r.n_links, r.component_id, r.kept) for r in found[340:]] == [(0, n, True) for n in range(340, 346)]
    expected = groups(range(340), np.argwhere(near).tolist())
    assert np.mean([r.component_id == expected[r.vec_id] for r in found[:340]]) > 0.95
