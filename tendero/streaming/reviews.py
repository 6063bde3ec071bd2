"""Review KPIs and sentiment scoring over reviews arriving as a stream.

Daily KPIs are one streaming aggregation by day of ``created_at`` (no
watermark: late reviews update their own day). Scoring applies a model that
was fitted once, before the stream starts, on the reviews table: its
vocabulary and per-class log probabilities (both bounded by the vocabulary
size) are stored once and broadcast into every micro-batch. Each batch's
scores are written to a folder named by the batch id, so a batch re-run
after a restart replaces its own output and every review appears once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators import sentiment as st
from tendero.operators import text as tx
from tendero.plans.sentiment import SENTIMENT_CTES
from tendero.session import fresh_work_path
from tendero.sources.tables import REVIEWS_SCHEMA, read_table, table_path
from tendero.streaming.sources import (
    parquet_stream,
    read_appended,
    read_latest,
    run_to_end,
    start_append_query,
    start_upsert_query,
)
from tendero.sources.sinks import stored

POSITIVE_LABEL = "Positivo"


def start_review_kpis(reviews: DataFrame, work_dir: str, available_now: bool = True):
    """Start the daily review KPI query; state and output live under ``work_dir``."""
    daily = reviews.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        (F.lit(100.0) * F.avg(F.when(F.col("sentiment") == POSITIVE_LABEL, 1.0).otherwise(0.0))).alias(
            "positive_pct"
        ),
    )
    out, ckpt = os.path.join(work_dir, "out", "daily"), os.path.join(work_dir, "checkpoints", "daily")
    return [start_upsert_query(daily, out, ckpt, name=f"review_kpis_{os.path.basename(work_dir)}",
                               available_now=available_now)]


def read_review_kpis(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current daily review count, mean rating and positive share."""
    return read_latest(
        spark,
        os.path.join(work_dir, "out", "daily"),
        ["day"],
        "day date, reviews bigint, avg_rating double, positive_pct double",
    )


class FrozenModel:
    """A fitted sentiment model materialised once for scoring many batches."""

    def __init__(self, model: st.NaiveBayesModel):
        self.model = model
        self.vocabulary = stored(model.vocabulary.select("term", "idf"), "vocabulary")
        self.wide = stored(model.wide(), "class-weights")

    def score(self, reviews: DataFrame) -> DataFrame:
        """``review_id``, ``predicted_sentiment`` and its probability for a batch of reviews."""
        counts = tx.review_term_counts(reviews, self.vocabulary)
        weights = tx.tfidf_weights(counts, self.vocabulary)
        scores = st.class_scores(self.model, weights, reviews.select("review_id"), wide=self.wide)
        return st.predict_with_probability(self.model, scores)


def start_review_scoring(reviews: DataFrame, model: FrozenModel, work_dir: str, available_now: bool = True):
    """Start the query that scores each arriving review with the frozen model."""
    out, ckpt = os.path.join(work_dir, "out", "scores"), os.path.join(work_dir, "checkpoints", "scores")
    return [
        start_append_query(reviews, model.score, out, ckpt, name=f"review_scoring_{os.path.basename(work_dir)}",
                           available_now=available_now)
    ]


def read_review_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every scored review: ``review_id``, ``predicted_sentiment``, ``probability``."""
    return read_appended(
        spark,
        os.path.join(work_dir, "out", "scores"),
        "review_id bigint, predicted_sentiment string, probability double",
    )


def streaming_review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``reviews`` to the end and return the daily review KPIs."""
    work_dir = fresh_work_path(spark, "streaming_review_kpis")
    run_to_end(start_review_kpis(parquet_stream(spark, table_path(data_dir, "reviews"), REVIEWS_SCHEMA), work_dir))
    return read_review_kpis(spark, work_dir)


def streaming_review_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment model on the reviews table, then score the reviews as a stream."""
    model = FrozenModel(st.train_sentiment(read_table(spark, data_dir, "reviews")).model)
    work_dir = fresh_work_path(spark, "streaming_review_scoring")
    stream = parquet_stream(spark, table_path(data_dir, "reviews"), REVIEWS_SCHEMA)
    run_to_end(start_review_scoring(stream, model, work_dir))
    return read_review_scores(spark, work_dir)


STREAMING_REVIEW_KPIS_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS reviews, avg(rating)::DOUBLE AS avg_rating,
       100.0 * avg(CASE WHEN sentiment = 'Positivo' THEN 1.0 ELSE 0.0 END) AS positive_pct
FROM reviews GROUP BY 1
"""

STREAMING_REVIEW_SCORING_SQL = f"""
WITH {SENTIMENT_CTES},
m AS (SELECT review_id, label, score, score - max(score) OVER (PARTITION BY review_id) AS d FROM sc),
p AS (SELECT review_id, label, exp(d) / sum(exp(d)) OVER (PARTITION BY review_id) AS probability FROM m)
SELECT pred.review_id, pred.predicted_sentiment, p.probability
FROM pred JOIN p ON p.review_id = pred.review_id AND p.label = pred.predicted_sentiment
"""
