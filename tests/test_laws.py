"""Properties every result must keep, checked on the sf0.01 and odd-row tables."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tendero.operators import accounts as ac
from tendero.operators import geography as geo
from tendero.operators import overview as ov
from tendero.operators import segments as sg
from tendero.operators import sentiment as st
from tendero.plans import accounts as ac_plan
from tendero.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_shares_sum_to_100(spark, data_dir):
    reviews = read_table(spark, data_dir, "reviews")
    assert math.isclose(ov.rating_distribution(reviews).agg(F.sum("pct")).first()[0], 100.0)
    dist = ov.sentiment_distribution(reviews)
    assert math.isclose(dist.agg(F.sum("pct")).first()[0], 100.0)
    positive = dist.where("sentiment = 'Positivo'").first()
    assert math.isclose(positive["pct"], ov.review_kpis(reviews).first()["positive_pct"])


def test_split_laws(spark, data_dir):
    reviews = read_table(spark, data_dir, "reviews")
    counts = st.class_counts(st.sentiment_classes(reviews))
    split = st.train_test_split(reviews, counts).collect()
    n = sum(counts.values())
    n_test = math.ceil(n * 20 / 100)
    assert len(split) == n and len({r["review_id"] for r in split}) == n
    assert sum(r["is_test"] for r in split) == n_test
    for label, n_c in counts.items():
        got = sum(1 for r in split if r["sentiment"] == label and r["is_test"])
        assert abs(got - n_test * n_c / n) < 1


def test_split_matches_a_direct_ranking(spark, sf001):
    import hashlib

    reviews = read_table(spark, sf001, "reviews")
    counts = st.class_counts(st.sentiment_classes(reviews))
    quotas = st.split_quotas(counts)
    rows = reviews.select("review_id", "sentiment").collect()
    expected = set()
    for label in counts:
        ids = sorted(
            (hashlib.md5(f"42:{r['review_id']}".encode()).hexdigest(), r["review_id"])
            for r in rows
            if r["sentiment"] == label
        )
        expected |= {rid for _, rid in ids[: quotas[label]]}
    got = {r["review_id"] for r in st.train_test_split(reviews, counts).where("is_test").collect()}
    assert got == expected


def test_model_and_probability_laws(spark, data_dir):
    run = st.train_sentiment(read_table(spark, data_dir, "reviews"))
    params = run.model.params
    per_class = params.groupBy("label").agg(F.sum(F.exp("log_prob")).alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in per_class)
    assert math.isclose(sum(math.exp(p) for p in run.model.priors.values()), 1.0)
    norms = run.weights.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in norms)
    probs = st.predict_proba(run.model, run.scores())
    sums = probs.groupBy("review_id").agg(F.sum("probability").alias("s"), F.max("probability").alias("m"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    best = probs.join(sums, "review_id").where(F.col("probability") == F.col("m"))
    mismatched = best.join(run.predictions(), "review_id").where(F.col("label") != F.col("predicted_sentiment"))
    assert mismatched.count() == 0


def test_segmentation_laws(spark, data_dir):
    features = sg.customer_features(read_table(spark, data_dir, "order_lines")).persist()
    seg = sg.segment_customers(features)
    customers = seg.customers.persist()
    assert customers.count() == customers.select("customer_id").distinct().count() == features.count()
    clustered = customers.where("cluster IS NOT NULL")
    labels = {r["cluster"]: r["cluster_label"] for r in clustered.select("cluster", "cluster_label").distinct().collect()}
    assert sorted(labels) == list(range(3)) and all(v == f"Segmento {k + 1}" for k, v in labels.items())
    # Every customer is at least as close to its own cluster's mean as to any other.
    scaled = sg.standardize(features, list(sg.FEATURES)).join(clustered.select("customer_id", "cluster"), "customer_id")
    zcols = [f"z_{c}" for c in sg.FEATURES]
    means = {
        r["cluster"]: [r[z] for z in zcols] for r in scaled.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in zcols]).collect()
    }
    for row in scaled.collect():
        d = {k: sum((row[z] - m[i]) ** 2 for i, z in enumerate(zcols)) for k, m in means.items()}
        assert d[row["cluster"]] <= min(d.values()) + 1e-9
    profiles = sg.segment_profiles(customers).collect()
    assert sum(r["customers"] for r in profiles) == clustered.count()
    personas = sg.segment_personas(customers).collect()
    assert any(r["spent_ratio"] == 1.0 for r in personas) and any(r["freq_ratio"] == 1.0 for r in personas)


def test_sketch_accuracy(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    exact = {r["place"]: r["unique_customers"] for r in geo.place_stats(lines).collect()}
    for r in geo.approx_customers_per_place(lines).collect():
        e = exact[r["place"]]
        assert abs(r["estimated_customers"] - e) <= 0.05 * e
    amounts = {}
    for r in lines.where("place IS NOT NULL AND total_amount IS NOT NULL").select("place", "total_amount").collect():
        amounts.setdefault(r["place"], []).append(r["total_amount"])
    for r in geo.approx_line_amount_quantiles(lines).collect():
        values = sorted(amounts[r["place"]])
        n = len(values)
        assert r["lines"] == n
        for q, got in ((0.5, r["median_amount"]), (0.9, r["p90_amount"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(p - target) <= 0.01 * n + 1e-9 for p in positions)


def test_account_log_merge_is_idempotent_and_order_free(spark, data_dir):
    log = read_table(spark, data_dir, "customer_accounts")
    once = sorted(map(tuple, ac.latest_accounts(log).collect()))
    twice = sorted(map(tuple, ac.latest_accounts(log.unionByName(log)).collect()))
    shuffled = sorted(map(tuple, ac.latest_accounts(log.orderBy(F.rand(7))).collect()))
    assert once == twice == shuffled
    table_dir = tempfile.mkdtemp(prefix="accounts-")
    first = sorted(map(tuple, ac_plan.upsert_account_log(spark, log, table_dir).collect()))
    again = sorted(map(tuple, ac_plan.upsert_account_log(spark, log, table_dir).collect()))
    assert first == again == once


def test_preview_is_stored_order(spark, data_dir):
    import pyarrow.parquet as pq

    from tendero.plans import overview as plan

    got = plan.order_lines_preview(spark, data_dir).collect()
    table = pq.read_table(f"{data_dir}/order_lines.parquet").slice(0, 8).to_pylist()
    assert [r["row_number"] for r in got] == list(range(1, len(table) + 1))
    assert [r["order_id"] for r in got] == [t["order_id"] for t in table]
    assert [r["total_amount"] for r in got] == [t["total_amount"] for t in table]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from oracle import assert_same_rows, rows_of_spark
    from tendero.operators import baskets as mb
    from tendero.operators import text as tx

    lines = read_table(spark, sf001, "order_lines")
    reviews = read_table(spark, sf001, "reviews")
    cases = ((ov.sales_kpis, None), (geo.place_report, ["place"]), (sg.customer_features, ["customer_id"]),
             (mb.order_baskets, ["order_id"]))
    for a, b in ((lines, lines.repartition(7)), (lines.coalesce(1), lines.repartition(13, "place"))):
        for op, key in cases:
            assert_same_rows(rows_of_spark(op(b)), rows_of_spark(op(a)), key)
    n = reviews.count()
    one = rows_of_spark(tx.tfidf_vocabulary(tx.review_term_counts(reviews.coalesce(1)), n))
    many = rows_of_spark(tx.tfidf_vocabulary(tx.review_term_counts(reviews.repartition(5)), n))
    assert_same_rows(many, one, ["term"])


def test_label_domain_is_sorted_and_distinct(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    got = [r[0] for r in ov.label_domain(reviews, "sentiment").collect()]
    assert got == sorted(set(got)) and None not in got


def test_segmentation_is_repeatable(spark, odd_dir):
    runs = []
    for _ in range(2):
        seg = sg.segment_customers(sg.customer_features(read_table(spark, odd_dir, "order_lines")))
        runs.append(sorted((r["customer_id"], r["cluster"]) for r in seg.customers.collect()))
    assert runs[0] == runs[1]
