"""The rule miner against brute-force enumeration on random baskets."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs

from tendero.operators import baskets as mb

ITEMS = ["a", "b", "c", "d", "e", "Á", "z "]


def brute_force(baskets, min_support, min_conf, min_lift):
    n = len(baskets)
    sets = [frozenset(b) for b in baskets]
    counts = {}
    for size in range(1, len(ITEMS) + 1):
        for combo in itertools.combinations(sorted(ITEMS), size):
            c = sum(1 for s in sets if set(combo) <= s)
            if c and Fraction(c, n) >= Fraction(str(min_support)):
                counts[combo] = c
    rules = {}
    for items, n_ac in counts.items():
        if len(items) < 2:
            continue
        for k in range(1, len(items)):
            for a in itertools.combinations(items, k):
                c = tuple(x for x in items if x not in a)
                n_a, n_c = counts[a], counts[c]
                if Fraction(n_ac, n_a) >= Fraction(str(min_conf)) and Fraction(n_ac * n, n_a * n_c) >= Fraction(
                    str(min_lift)
                ):
                    rules[(", ".join(a), ", ".join(c))] = n_ac * n / (n_a * n_c)
    return counts, rules


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    baskets=hs.lists(hs.lists(hs.sampled_from(ITEMS), unique=True, max_size=5), min_size=1, max_size=30),
    min_support=hs.sampled_from([0.05, 0.1, 0.2, 0.35]),
)
def test_itemsets_and_rules_match_brute_force(spark, baskets, min_support):
    df = spark.createDataFrame(
        [(i, sorted(b), len(b)) for i, b in enumerate(baskets)], "order_id long, items array<string>, size int"
    )
    result = mb.mine_rules(df, min_support=min_support, min_confidence=0.3, min_lift=1.2)
    counts, rules = brute_force(baskets, min_support, 0.3, 1.2)
    got = {tuple(r["items"]): r["count"] for r in result.itemsets.collect()}
    assert got == counts
    got_rules = {(r["antecedents"], r["consequents"]): r["lift"] for r in result.filtered.collect()}
    assert got_rules.keys() == rules.keys()
    for key, lift in rules.items():
        assert math.isclose(got_rules[key], lift, rel_tol=1e-12)
    all_rules = result.rules.count()
    expected_all = sum(2 ** len(s) - 2 for s in counts if len(s) >= 2)
    assert all_rules == expected_all


def test_recommendations_match_brute_force(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "b", "d"], ["b", "c"], ["a", "c"], ["d"], ["a", "b", "c", "d"], []]
    df = spark.createDataFrame(
        [(i, b, len(b)) for i, b in enumerate(baskets)], "order_id long, items array<string>, size int"
    )
    result = mb.mine_rules(df, min_support=0.2, min_confidence=0.3, min_lift=1.0)
    rules = [(set(r["a_items"]), set(r["c_items"]), r["lift"], r["confidence"]) for r in result.filtered.collect()]
    expected = {}
    for i, b in enumerate(baskets):
        for a, c, lift, conf in rules:
            if a <= set(b):
                for item in c - set(b):
                    best = expected.get((i, item), (-1.0, -1.0))
                    expected[(i, item)] = (max(best[0], lift), max(best[1], conf))
    got = {
        (r["order_id"], r["product_name"]): (r["best_lift"], r["best_confidence"])
        for r in mb.basket_recommendations(df, result.filtered).collect()
    }
    assert got == expected


def test_pair_counts_match_brute_force(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["b", "c"], ["c"], [], ["a", "c", "d"]]
    df = spark.createDataFrame(
        [(i, b, len(b)) for i, b in enumerate(baskets)], "order_id long, items array<string>, size int"
    )
    expected = {}
    for b in baskets:
        for x, y in itertools.combinations(sorted(b), 2):
            expected[(x, y)] = expected.get((x, y), 0) + 1
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in mb.product_pair_cooccurrence(df).collect()}
    assert got == expected


def test_recommendations_are_made_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(mb, "TASK_BASKETS", 10)
    baskets = spark.createDataFrame([(n, ["a", "b"] if n % 2 else ["a", "c"]) for n in range(100)], "order_id long, items array<string>")
    rules = [(["a"], ["b"], 2.0, 0.5), (["a", "c"], ["b", "d"], 3.0, 0.4)]
    rules = spark.createDataFrame(rules, "a_items array<string>, c_items array<string>, lift double, confidence double")
    found = mb.basket_recommendations(baskets, rules)
    expected = {(n, item, 3.0, most) for n in range(0, 100, 2) for item, most in (("b", 0.5), ("d", 0.4))}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.rdd.getNumPartitions() == 11
