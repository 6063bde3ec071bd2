"""Elbow curve and segment points on customers made up for the test, in three clear groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tendero.operators import segments as sg
from tendero.operators.segments import elbow_curve, segment_points

CENTRES = [(10.0, 1), (500.0, 10), (2000.0, 40)]


@pytest.fixture(scope="module")
def features(spark):
    rows = [(10 * g + n, spent + n, orders + n % 2) for g, (spent, orders) in enumerate(CENTRES) for n in range(8)]
    return spark.createDataFrame(rows, "customer_id long, total_spent double, order_count long")


def test_elbow_curve_bends_at_the_number_of_groups(features):
    cols = ["total_spent", "order_count"]
    curve = dict(elbow_curve(features, cols, ks=(2, 3, 4, 30), n_init=4))
    # More clusters than customers are skipped.
    assert list(curve) == [2, 3, 4]
    # Squares within the three groups, in units of the population deviations.
    rows = [(r.total_spent, r.order_count, r.customer_id // 10) for r in features.collect()]
    expected = 0.0
    for col in range(2):
        values = [r[col] for r in rows]
        mean = sum(values) / len(values)
        variance = sum((v - mean) ** 2 for v in values) / len(values)
        for group in range(3):
            own = [r[col] for r in rows if r[2] == group]
            expected += sum((v - sum(own) / len(own)) ** 2 for v in own) / variance
    assert curve[3] == pytest.approx(expected, rel=1e-6)
    assert curve[2] > 20 * curve[3] > 20 * curve[4]


def test_fits_share_their_passes(features, monkeypatch):
    passes = []
    one_pass = sg._nearest_sums
    monkeypatch.setattr(sg, "_nearest_sums", lambda points, fits: passes.append(len(fits)) or one_pass(points, fits))
    cols = ["total_spent", "order_count"]
    vectors = sg._vectors(sg.standardize(features, cols), cols).coalesce(1).cache()
    jobs = [(k, seed) for k in (2, 3, 5) for seed in range(4)]
    fits = sg.restarts(vectors, jobs)
    # The first pass serves all fits, and later ones only those that still move.
    assert passes[0] == len(jobs) and passes == sorted(passes, reverse=True) and len(passes) < 20
    points = [row.features.toArray() for row in vectors.collect()]
    for (k, _), fit in zip(jobs, fits, strict=True):
        assert len(fit.centres) == k and sum(fit.sizes) == len(points)
        squares = [min(((point - centre) ** 2).sum() for centre in fit.centres) for point in points]
        assert fit.cost == pytest.approx(sum(squares), rel=1e-9)


def test_segment_points_leave_out_customers_without_segment(features):
    cluster = F.when(F.col("customer_id") < 20, F.floor(F.col("customer_id") / 10).cast("int"))
    label = F.concat(F.lit("S"), F.col("cluster").cast("string"))
    customers = features.withColumn("cluster", cluster).withColumn("cluster_label", label)
    points = segment_points(customers).collect()
    expected = {(r.customer_id, f"S{r.customer_id // 10}", r.total_spent, r.order_count) for r in features.collect() if r.customer_id < 20}
    assert len(points) == 16 and {tuple(p) for p in points} == expected
