"""People behind accounts, accounts at purchase, and spelling: small made-up tables and plain versions."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from oracle import duck
from tendero.operators import recommendations
from tendero.operators.accounts import orders_with_account
from tendero.operators.components import connected_components
from tendero.operators.conform import conform_order_lines, unmatched_values
from tendero.operators.identities import identity_map
from tendero.operators.recommendations import recommend_products
from tendero.plans import catalogue
from tendero.session import checkpoint_root
from tendero.sources.tables import CUSTOMER_ACCOUNTS_SCHEMA, DISTRICTS_SCHEMA, ORDER_LINES_SCHEMA, PRODUCTS_SCHEMA

DAY = [datetime(2025, 1, n) for n in range(1, 10)]


def order_line(**values) -> tuple:
    return tuple(values.get(name) for name in ORDER_LINES_SCHEMA.names)


def account(customer, email, updated, place="Norte", opted=True) -> tuple:
    return customer, email, place, DAY[0], 1990, opted, updated


def test_people_are_chains_of_shared_addresses(spark):
    pairs = [(n + 1, f"chain{n}@x") for n in range(30)] + [(n + 2, f" CHAIN{n}@x ") for n in range(30)]
    pairs += [(77, None), (78, ""), (None, "guest@x"), (5000, "hub@x"), (4000, "hub@x"), (4000, "hub@x"), (None, None)]
    lines = spark.createDataFrame([order_line(customer_id=c, email=e) for c, e in pairs], ORDER_LINES_SCHEMA)
    log = spark.createDataFrame([account(78, "late@x", DAY[1]), account(79, "late@x", DAY[2])], CUSTOMER_ACCOUNTS_SCHEMA)
    found = {(r.kind, r.member): r.person_id for r in identity_map(lines, log).collect()}
    expected = {("customer", str(n)): 1 for n in range(1, 32)} | {("email", f"chain{n}@x"): 1 for n in range(30)}
    expected |= {("customer", "77"): 77, ("customer", "78"): 78, ("customer", "79"): 78, ("email", "late@x"): 78}
    expected |= {("email", "guest@x"): None, ("customer", "4000"): 4000, ("customer", "5000"): 4000, ("email", "hub@x"): 4000}
    assert found == expected


def test_components_leave_one_folder(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    links = spark.range(200).select("id", (F.col("id") + 1).alias("next"))
    assert {r.component_id for r in connected_components(links).collect()} == {0}
    assert len([name for name in set(os.listdir(root)) - before if name.startswith("links-")]) == 1


def test_account_in_force_at_purchase(spark):
    log = [account(1, "a@x", DAY[2]), account(1, None, DAY[4], "Sur", None), account(1, "a@x", DAY[2])]
    dates = {10: DAY[1], 11: DAY[2], 12: DAY[3], 13: DAY[4], 14: None}
    lines = [order_line(order_id=o, customer_id=1, order_date=d, total_amount=2.0) for o, d in dates.items()]
    lines += [order_line(order_id=12, customer_id=1, order_date=DAY[8]), order_line(order_id=15, customer_id=2), lines[0]]
    found = orders_with_account(
        spark.createDataFrame(lines, ORDER_LINES_SCHEMA), spark.createDataFrame(log, CUSTOMER_ACCOUNTS_SCHEMA)
    )
    rows = {r.order_id: (r.order_total, r.account_updated_at, r.home_place, r.email, r.marketing_opt_in) for r in found.collect()}
    none = (None, None, None, None)
    assert rows == {
        10: (4.0, *none),
        11: (2.0, DAY[2], "Norte", "a@x", True),
        12: (2.0, DAY[2], "Norte", "a@x", True),
        13: (2.0, DAY[4], "Sur", None, None),
        14: (2.0, *none),
        15: (0.0, *none),
    }


def test_recommendations_by_hand(spark):
    bought = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 4), (5, 3), (5, 9)]
    lines = [order_line(customer_id=c, product_id=p, quantity=1) for c, p in bought]
    lines += [order_line(customer_id=3, product_id=2, quantity=n) for n in (1, -1)]
    products = [(n, f"p{n}", "c", 1.0, n != 9) for n in (1, 2, 3, 4, 9)]
    found = recommend_products(
        spark.createDataFrame(lines, ORDER_LINES_SCHEMA), spark.createDataFrame(products, PRODUCTS_SCHEMA)
    )
    rows = {(r.customer_id, r.rank): (r.product_id, r.score) for r in found.collect()}
    # Owners: product 1 has three, 2 two, 3 two; nobody shares product 4, and 9 is no longer sold.
    assert rows == {
        (1, 1): (3, round(1 / 6**0.5 + 1 / 2, 6)),
        (3, 1): (2, round(2 / 6**0.5, 6)),
        (3, 2): (3, round(1 / 6**0.5, 6)),
        (5, 1): (2, 0.5),
        (5, 2): (1, round(1 / 6**0.5, 6)),
    }


def test_recommendations_do_not_depend_on_the_size_of_tasks(spark, monkeypatch):
    bought = [(c, p) for c in range(60) for p in range(30) if (c * 7 + p * p) % 11 < 3]
    lines = spark.createDataFrame([order_line(customer_id=c, product_id=p, quantity=1) for c, p in bought], ORDER_LINES_SCHEMA)
    products = spark.createDataFrame([(n, f"p{n}", "c", 1.0, n % 5 > 0) for n in range(30)], PRODUCTS_SCHEMA)
    whole = sorted(map(tuple, recommend_products(lines, products, 4).collect()))
    monkeypatch.setattr(recommendations, "TASK_ROWS", 100)
    monkeypatch.setattr(recommendations, "CELLS", 200)
    assert sorted(map(tuple, recommend_products(lines, products, 4).collect())) == whole

    owners = {p: {c for c, q in bought if q == p} for p in range(30)}
    for customer in range(60):
        has = {p for c, p in bought if c == customer}
        scores = {
            p: round(sum(len(owners[p] & owners[q]) / (len(owners[p]) * len(owners[q])) ** 0.5 for q in has), 6)
            for p in owners
            if p % 5 and p not in has and owners[p]
        }
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:4]
        assert [(p, score) for c, _, p, score in whole if c == customer] == [(p, -score) for score, p in best]


def test_conformed_lines_match_sql(spark, odd_dir):
    found = Counter(map(tuple, catalogue.conformed_order_lines(spark, odd_dir).collect()))
    assert found == Counter(duck(odd_dir).sql(catalogue.CONFORMED_ORDER_LINES_SQL).fetchall())


def test_conforming_keeps_what_matches_nothing(spark):
    products = [(1, "Té", "Bebidas", 1.0, True), (2, "TÉ ", "Otras", 1.0, True), (3, "Pan", None, 1.0, True)]
    districts = [("Norte", "N", 1, 10), ("norte", "N", 1, 10)]
    lines = [
        order_line(product_id=9, product_name=" té\n", category="x", place=" NORTE "),
        order_line(product_id=3, product_name="Té", category="x", place="Oeste"),
        order_line(product_name="Te"),
        order_line(product_name="Te"),
    ]
    conformed = conform_order_lines(
        spark.createDataFrame(lines, ORDER_LINES_SCHEMA),
        spark.createDataFrame(products, PRODUCTS_SCHEMA),
        spark.createDataFrame(districts, DISTRICTS_SCHEMA),
    )
    kept = ["product_id", "product_name", "category", "place", "place_known", "product_known"]
    assert Counter(map(tuple, conformed.select(kept).collect())) == {
        (1, "Té", "Bebidas", "Norte", True, True): 1,
        (3, "Pan", None, "Oeste", False, True): 1,
        (None, "Te", None, None, False, False): 2,
    }
    assert {tuple(r) for r in unmatched_values(conformed).collect()} == {
        ("place", None, "Oeste", 1),
        ("place", None, None, 2),
        ("product", None, "Te", 2),
    }
