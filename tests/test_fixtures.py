"""Small hand-built inputs with exact expected values: nulls, returns, ties and exact bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from tendero.operators import baskets as mb
from tendero.operators import geography as geo
from tendero.operators import overview as ov
from tendero.operators import segments as sg
from tendero.operators import sentiment as st
from tendero.operators import text as tx
from tendero.sources.tables import ORDER_LINES_SCHEMA, InputValidationError, validate_inputs

# Order lines made up for this test: customer, order, product, category, quantity, amount, place.
LINES = [
    (1, 10, "pan", "food", 2, 10.0, "Lima"),
    (1, 10, "leche", "drink", 1, 20.0, "Lima"),
    (1, 11, "pan", "food", 1, 30.0, "Cusco"),
    (2, 12, "leche", "drink", 1, 30.0, "Cusco"),
    (2, 13, "pan", "food", 1, 5.0, "Lima"),
    (2, 13, "pan", "food", -1, -5.0, "Lima"),
    (3, 14, "cafe", None, 1, None, "Piura"),
    (None, None, "pan", "food", 1, 7.0, None),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (c, o, None, 1, p, cat, 1.0, q, amt, place, "x@example.com") for c, o, p, cat, q, amt, place in LINES
    ]
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def test_sales_kpis_average_is_per_order(lines):
    row = ov.sales_kpis(lines).first()
    assert row["total_sales"] == 97.0
    assert row["total_orders"] == 5
    assert row["total_customers"] == 3
    assert row["avg_order_value"] == 18.0


def test_customer_features_with_null_amounts(lines):
    got = {r["customer_id"]: tuple(r)[1:] for r in sg.customer_features(lines).collect()}
    assert got == {1: (60.0, 20.0, 2, 2), 2: (30.0, 10.0, 2, 2), 3: (0.0, None, 1, 0)}


def test_place_stats(lines):
    got = {r["place"]: tuple(r)[1:] for r in geo.place_stats(lines).collect()}
    assert got == {"Cusco": (60.0, 2, 30.0, 2), "Lima": (30.0, 2, 7.5, 2), "Piura": (0.0, 1, None, 1)}


def test_leading_category_ties_by_name_and_skips_null_categories(lines):
    got = [tuple(r) for r in geo.leading_category(lines).orderBy("rank").collect()]
    assert got == [(1, "Cusco", "drink", 30.0), (2, "Lima", "drink", 20.0)]


def test_place_report_keeps_every_place(lines):
    got = {r["place"]: r for r in geo.place_report(lines).collect()}
    assert got["Piura"]["leading_category"] is None and got["Piura"]["sales_rank"] == 3
    assert got["Cusco"]["sales_rank"] == 1 and got["Cusco"]["leading_category"] == "drink"


def test_baskets_net_returns_and_keep_empty_orders(lines):
    got = {r["order_id"]: r["items"] for r in mb.order_baskets(lines).collect()}
    assert got == {10: ["leche", "pan"], 11: ["pan"], 12: ["leche"], 13: [], 14: ["cafe"]}


def test_rounding_is_half_even_on_the_scaled_binary_value(spark):
    from tendero.functions import round_half_even

    df = spark.createDataFrame([(1.015,), (2.5,), (3.5,), (-0.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 2.5, 3.5, -0.5, 0.12]
    got0 = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert got0 == [1.0, 2.0, 4.0, -0.0, 0.0]


def _baskets(spark, baskets):
    return spark.createDataFrame([(i, b, len(b)) for i, b in enumerate(baskets)], "order_id long, items array<string>, size int")


def test_rules_have_every_split_and_inclusive_bounds(spark):
    baskets = _baskets(spark, [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["a"], ["d"], ["d"], ["d"], []])
    result = mb.mine_rules(baskets, min_support=0.25, min_confidence=0.3, min_lift=2.0)
    counts = {tuple(r["items"]): r["count"] for r in result.itemsets.collect()}
    assert counts == {
        ("a",): 4, ("b",): 3, ("c",): 2, ("d",): 3, ("a", "b"): 3, ("a", "c"): 2, ("b", "c"): 2, ("a", "b", "c"): 2
    }
    rules = {(r["antecedents"], r["consequents"]): r for r in result.rules.collect()}
    assert len(rules) == 12
    assert result.filtered.count() == 12
    r = rules[("c", "a, b")]
    assert r["support"] == 0.25 and r["confidence"] == 1.0
    assert math.isclose(r["lift"], 8 / 3)
    assert math.isclose(r["leverage"], 0.15625)
    assert r["conviction"] == float("inf")
    exact_two = [k for k, v in rules.items() if v["lift"] == 2.0]
    assert len(exact_two) == 6


def test_support_bound_is_exact(spark):
    baskets = _baskets(spark, [["a"]] * 7 + [["b"]] * 193)
    items = {tuple(r["items"]) for r in mb.frequent_itemsets(baskets, 0.035).collect()}
    assert ("a",) in items and ("b",) in items


def test_no_frequent_itemsets_gives_empty_results(spark):
    baskets = _baskets(spark, [["a"], ["b"], ["c"], []])
    result = mb.mine_rules(baskets, min_support=0.5)
    assert result.itemsets.count() == 0
    assert result.top.count() == 0
    assert tuple(result.summary().first()) == (0, 0)


# Reviews made up for this test.
REVIEWS = [
    Row(review_id=1, customer_id=1, order_id=1, review_text="Muy bueno", rating=5, sentiment="Positivo"),
    Row(review_id=2, customer_id=1, order_id=2, review_text="bueno y BUENO", rating=5, sentiment="Positivo"),
    Row(review_id=3, customer_id=2, order_id=3, review_text="Llegó roto", rating=1, sentiment="Negativo"),
    Row(review_id=4, customer_id=2, order_id=4, review_text=None, rating=4, sentiment="Positivo"),
]


def test_tfidf_weights_and_naive_bayes_probabilities(spark):
    reviews = spark.createDataFrame(REVIEWS)
    counts = tx.review_term_counts(reviews)
    vocab = tx.tfidf_vocabulary(counts, 4)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert len(idf) == 7
    assert math.isclose(idf["bueno"], 1.510826, abs_tol=1e-6)
    assert math.isclose(idf["roto"], 1.916291, abs_tol=1e-6)
    weights = tx.tfidf_weights(counts, vocab)
    w = {(r["review_id"], r["term"]): r["weight"] for r in weights.collect()}
    assert math.isclose(w[(1, "bueno")], 0.486934, abs_tol=1e-6)
    assert math.isclose(w[(1, "muy bueno")], 0.617614, abs_tol=1e-6)
    assert math.isclose(w[(2, "bueno")], 0.844493, abs_tol=1e-6)
    assert math.isclose(w[(2, "bueno bueno")], 0.535566, abs_tol=1e-6)
    assert math.isclose(w[(3, "llegó roto")], 0.577350, abs_tol=1e-6)
    assert not any(k[0] == 4 for k in w)
    split = spark.createDataFrame([(r.review_id, r.sentiment, False) for r in REVIEWS], "review_id long, sentiment string, is_test boolean")
    model = st.fit_naive_bayes(weights, split, vocab, 4)
    probs = st.predict_proba(model, st.class_scores(model, weights, reviews))
    p_pos = {r["review_id"]: r["probability"] for r in probs.where("label = 'Positivo'").collect()}
    expected = {1: 0.864580, 2: 0.863187, 3: 0.514191, 4: 0.75}
    for rid, p in expected.items():
        assert math.isclose(p_pos[rid], p, abs_tol=1e-6)
    preds = {r["review_id"]: r["predicted_sentiment"] for r in st.predict(model, st.class_scores(model, weights, reviews)).collect()}
    assert preds == {1: "Positivo", 2: "Positivo", 3: "Positivo", 4: "Positivo"}


def test_evaluation_report(spark):
    rows = list(zip(range(6), "PPPNNU", "PPNNPP"))
    test = spark.createDataFrame(rows, "review_id long, sentiment string, predicted_sentiment string")
    acc = st.accuracy(test).first()
    assert (acc["test_rows"], acc["correct"], acc["accuracy"]) == (6, 3, 0.5)
    report = {r["label"]: tuple(r)[1:] for r in st.classification_report(test).collect()}
    assert report == {
        "N": (0.5, 0.5, 0.5, 2),
        "P": (0.5, 0.667, 0.571, 3),
        "U": (0.0, 0.0, 0.0, 1),
        "macro avg": (0.333, 0.389, 0.357, 6),
        "weighted avg": (0.417, 0.5, 0.452, 6),
    }
    cm = {(r["actual"], r["predicted"]): r["count"] for r in st.confusion_matrix(test, ["N", "P", "U"]).collect()}
    assert len(cm) == 9 and cm[("P", "P")] == 2 and cm[("U", "U")] == 0 and sum(cm.values()) == 6


def test_split_quotas_follow_largest_remainder():
    assert st.split_quotas({"a": 5, "b": 3, "c": 2}, 20) == {"a": 1, "b": 1, "c": 0}
    quotas = st.split_quotas({"x": 7, "y": 7, "z": 7}, 20)
    assert sum(quotas.values()) == math.ceil(21 * 0.2) and quotas == {"x": 2, "y": 2, "z": 1}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "customer_id long, a double, b double")
    got = {r["customer_id"]: (r["z_a"], r["z_b"]) for r in sg.standardize(df, ["a", "b"]).collect()}
    assert math.isclose(got[1][0], -1.224745, abs_tol=1e-6) and got[2][0] == 0.0
    assert math.isclose(got[3][0], 1.224745, abs_tol=1e-6)
    assert all(v[1] == 0.0 for v in got.values())


def test_kmeans_recovers_separated_blobs(spark):
    pts = [
        (i, float(cx + dx), float(cy + dy))
        for i, ((cx, cy), (dx, dy)) in enumerate(
            ((c, d) for c in ((0, 0), (100, 0), (0, 100)) for d in ((1, 1), (1, -1), (-1, 1), (-1, -1)))
        )
    ]
    df = spark.createDataFrame(pts, "customer_id long, z_x double, z_y double")
    vectors = sg._vectors(df, ["x", "y"])
    model, cost = sg.best_fit(vectors, 3)
    centres = sg.lloyd_fixed_point(df, ["z_x", "z_y"], [list(map(float, c)) for c in model.clusterCenters()])
    assigned = sg._assign(df, ["z_x", "z_y"], centres)
    sizes = sorted(r["count"] for r in assigned.groupBy("cluster").count().collect())
    assert sizes == [4, 4, 4]
    assert math.isclose(cost, 24.0, rel_tol=1e-9)


def test_personas_use_strict_bounds(spark):
    means = [(0, 100.0, 10), (1, 60.0, 10), (2, 40.0, 4), (3, 10.0, 5)]
    rows = [(i * 10 + j, c, f"Segmento {c + 1}", s, n) for i, (c, s, n) in enumerate(means) for j in range(2)]
    customers = spark.createDataFrame(rows, "customer_id long, cluster int, cluster_label string, total_spent double, order_count long")
    got = {r["cluster"]: r["persona"] for r in sg.segment_personas(customers).collect()}
    assert got == {0: "Cliente VIP", 1: "Cliente Potencial", 2: "Cliente Ocasional", 3: "Cliente Potencial"}
    strategies = {r["persona"] for r in sg.segment_strategies(sg.segment_personas(customers)).collect()}
    assert strategies == {"Cliente VIP", "Cliente Potencial", "Cliente Ocasional"}


def test_missing_columns_of_both_tables_are_reported(spark):
    tx_df = spark.createDataFrame([(1, 2)], "customer_id long, order_id long")
    rv_df = spark.createDataFrame([("x",)], "review_text string")
    with pytest.raises(InputValidationError) as err:
        validate_inputs(tx_df, rv_df)
    assert "product_name" in str(err.value) and "sentiment" in str(err.value)
    assert err.value.missing["reviews"] == ["customer_id", "order_id", "rating", "sentiment"]


def test_fewer_than_two_features_is_an_error():
    with pytest.raises(sg.FeatureSelectionError):
        sg.select_features(["total_spent"])


def test_fewer_than_two_classes_is_an_error(spark):
    one = spark.createDataFrame([r.asDict() | {"sentiment": "Positivo"} for r in REVIEWS])
    with pytest.raises(tx.TooFewClassesError):
        st.train_sentiment(one)
    # One row per label: the labels exist but none can be split into train and test.
    singles = spark.createDataFrame([r.asDict() | {"sentiment": s} for r, s in zip(REVIEWS, "ABCD")])
    with pytest.raises(tx.TooFewClassesError):
        st.train_sentiment(singles)


def test_saved_model_scores_like_the_fitted_one(spark, tmp_path):
    rows = [r.asDict() | {"review_id": r.review_id + 10 * copy} for copy in range(3) for r in REVIEWS]
    reviews = spark.createDataFrame(rows)
    run = st.train_sentiment(reviews, test_pct=20)
    run.model.save(str(tmp_path / "model"))
    loaded = st.NaiveBayesModel.load(spark, str(tmp_path / "model"))
    assert loaded.classes == run.model.classes and loaded.priors == run.model.priors
    a = {r["review_id"]: r["predicted_sentiment"] for r in st.predict(run.model, st.class_scores(run.model, run.weights, reviews)).collect()}
    b = {r["review_id"]: r["predicted_sentiment"] for r in st.predict(loaded, st.class_scores(loaded, run.weights, reviews)).collect()}
    assert a == b and len(a) == 12
