"""The whole analysis as one job: validate, compute the five analyses, write five tables.

Every table is written with ``overwrite``: a run restarted after a failure
rewrites each table completely, never appends, and a table is either the
previous run's or this run's. Validation runs before any analysis, so a
failed check writes nothing.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators import baskets as mb
from tendero.operators import geography as geo
from tendero.operators import overview as ov
from tendero.operators import segments as sg
from tendero.operators import sentiment as st
from tendero.plans.baskets import RULE_CTES, itemset_ctes
from tendero.session import fresh_work_path
from tendero.sources.sinks import stored, write_result
from tendero.sources.tables import read_table, validate_inputs

log = logging.getLogger(__name__)

EXPORTS = ("customer_segments", "segment_summary", "classified_reviews", "association_rules", "place_scorecard")


def segment_summary(customers: DataFrame) -> DataFrame:
    """Segment profiles (rounded means) with each segment's persona."""
    personas = sg.segment_personas(customers).select("cluster_label", "persona")
    return sg.segment_profiles(customers).join(personas, "cluster_label", "left")


def write_segmentation(order_lines: DataFrame, out_dir: str, **params) -> sg.Segmentation:
    """Segment customers and write ``customer_segments`` and ``segment_summary`` under ``out_dir``."""
    features = stored(sg.customer_features(order_lines), "features")
    seg = sg.segment_customers(features, **params)
    write_result(seg.customers, os.path.join(out_dir, "customer_segments"))
    write_result(segment_summary(seg.customers), os.path.join(out_dir, "segment_summary"))
    return seg


def write_sentiment(reviews: DataFrame, out_dir: str, **params) -> st.SentimentRun:
    """Train the classifier, log its evaluation, write ``classified_reviews`` and keep the model."""
    run = st.train_sentiment(reviews, **params)
    predictions = stored(run.predictions(), "predictions")
    test = stored(run.test_predictions(predictions), "test-predictions")
    acc = st.accuracy(test).first()
    log.info("sentiment accuracy %s on %s test reviews", acc["accuracy"], acc["test_rows"])
    for row in st.confusion_matrix(test, run.model.classes).collect():
        log.info("confusion %s -> %s: %s", row["actual"], row["predicted"], row["count"])
    for row in st.classification_report(test).collect():
        log.info("report %s", row.asDict())
    write_result(reviews.join(predictions, "review_id", "left"), os.path.join(out_dir, "classified_reviews"))
    run.model.save(os.path.join(out_dir, "sentiment_model"))
    return run


def write_rules(order_lines: DataFrame, out_dir: str, **params) -> mb.MiningResult:
    """Mine the rules and write the top-n ``association_rules``; warn when nothing is found."""
    result = mb.mine_rules(mb.order_baskets(order_lines), **params)
    summary = result.summary().first()
    if not summary["itemsets"]:
        log.warning("no frequent itemsets at this minimum support")
    elif not summary["rules"]:
        log.warning("no rule passes the confidence and lift bounds")
    write_result(mb.rule_table(result.top), os.path.join(out_dir, "association_rules"))
    return result


def write_scorecard(order_lines: DataFrame, out_dir: str, n: int = geo.TOP_PLACES) -> None:
    """Write the ``place_scorecard`` of the top-n districts."""
    write_result(geo.place_scorecard(order_lines, n), os.path.join(out_dir, "place_scorecard"))


@dataclass
class AnalysisRun:
    """Outcome of one full run: the overview KPIs and the row count of each written table."""

    overview: DataFrame
    exports: DataFrame


def run_full_analysis(order_lines: DataFrame, reviews: DataFrame, out_dir: str) -> AnalysisRun:
    """Validate the inputs, run the five analyses with their defaults and write their tables."""
    validate_inputs(order_lines, reviews)
    # The order lines are not cached: each analysis scans only its own columns,
    # which at scale is cheaper than keeping the whole fact table in storage.
    lines = order_lines
    overview = ov.overview_dashboard(lines, reviews)
    log.info("overview: %s", overview.first().asDict())
    write_segmentation(lines, out_dir)
    write_sentiment(reviews, out_dir)
    write_rules(lines, out_dir)
    write_scorecard(lines, out_dir)
    spark = order_lines.sparkSession
    counts = [
        spark.read.parquet(os.path.join(out_dir, name)).agg(
            F.lit(name).alias("export_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in EXPORTS
    ]
    exports = counts[0]
    for c in counts[1:]:
        exports = exports.unionByName(c)
    return AnalysisRun(overview, exports)


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis on ``data_dir`` into the shared work folder; one row per written table."""
    out_dir = fresh_work_path(spark, "full-analysis-run")
    run = run_full_analysis(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "reviews"), out_dir)
    return run.exports


def _full_run_sql() -> str:
    return f"""
WITH {itemset_ctes()}, {RULE_CTES}
SELECT 'customer_segments' AS export_name,
       (SELECT count(DISTINCT customer_id) FROM order_lines) AS row_count
UNION ALL SELECT 'segment_summary', 3
UNION ALL SELECT 'classified_reviews', (SELECT count(*) FROM reviews)
UNION ALL SELECT 'association_rules', (SELECT least(20, count(*)) FROM filtered)
UNION ALL SELECT 'place_scorecard', (SELECT least(15, count(DISTINCT place)) FROM order_lines)
"""


FULL_ANALYSIS_RUN_SQL = _full_run_sql()
