"""The whole analysis: validation gates all writes, and a rerun rewrites every table whole."""

from __future__ import annotations

import os
import tempfile

import pytest

from tendero.plans.full_run import EXPORTS, run_full_analysis
from tendero.sources.tables import InputValidationError, read_table


def test_invalid_inputs_write_nothing(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="full-"), "out")
    lines = read_table(spark, sf0001, "order_lines").drop("email")
    with pytest.raises(InputValidationError):
        run_full_analysis(lines, read_table(spark, sf0001, "reviews"), out)
    assert not os.path.exists(out)


def test_rerun_rewrites_whole_tables(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="full-"), "out")
    lines = read_table(spark, sf0001, "order_lines")
    reviews = read_table(spark, sf0001, "reviews")
    first = {r["export_name"]: r["row_count"] for r in run_full_analysis(lines, reviews, out).exports.collect()}
    second = {r["export_name"]: r["row_count"] for r in run_full_analysis(lines, reviews, out).exports.collect()}
    assert first == second and set(first) == set(EXPORTS)
    assert first["customer_segments"] == lines.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert first["classified_reviews"] == reviews.count()
    assert first["segment_summary"] == 3
    assert first["place_scorecard"] == min(15, lines.where("place IS NOT NULL").select("place").distinct().count())
    segments = spark.read.parquet(os.path.join(out, "customer_segments"))
    assert segments.count() == segments.select("customer_id").distinct().count()
