"""Incoming reviews shown with the size and value of their orders, whichever arrives first.

Order lines and reviews are two streams. The first keeps a running total for every
order in Spark's state store and publishes the totals that changed; the second
publishes each review as it comes. ``read_reviews_with_orders`` joins what both have
published so far: a review is there before its order's lines are, and follows them as
they arrive. A further line thus costs one row, however many reviews the order has.

No watermark is set, so nothing is ever too late. Each stream resumes from its own
checkpoint; a batch that is run again replaces its earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendero.functions import sum_or_zero
from tendero.session import fresh_work_path
from tendero.sources.tables import ORDER_LINES_SCHEMA, REVIEWS_SCHEMA, table_path
from tendero.streaming.sources import (
    parquet_stream,
    read_appended,
    read_latest,
    run_to_end,
    start_append_query,
    start_upsert_query,
)


def start_reviews_with_orders(
    reviews: DataFrame, order_lines: DataFrame, work_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start both streams; their state and output live under ``work_dir``."""
    totals = (
        order_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), sum_or_zero("total_amount").alias("order_total"))
    )
    name = os.path.basename(work_dir)
    return [
        start_upsert_query(totals, *_paths(work_dir, "orders"), f"order_totals_{name}", available_now),
        start_append_query(
            reviews,
            lambda batch: batch.select("review_id", "order_id", "rating"),
            *_paths(work_dir, "reviews"),
            f"incoming_reviews_{name}",
            available_now,
        ),
    ]


def read_reviews_with_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every review so far: ``(review_id, order_id, rating, lines, order_total)``.

    ``lines`` is 0 and ``order_total`` null as long as no line of the order has come.
    """
    reviews = read_appended(spark, _paths(work_dir, "reviews")[0], "review_id bigint, order_id bigint, rating bigint")
    totals = read_latest(
        spark, _paths(work_dir, "orders")[0], ["order_id"], "order_id bigint, lines bigint, order_total double"
    )
    return reviews.join(totals, "order_id", "left").select(
        "review_id", "order_id", "rating", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"), "order_total"
    )


def streaming_reviews_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``reviews`` and ``order_lines`` to the end and return the reviews with their orders."""
    work_dir = fresh_work_path(spark, "reviews-with-orders")
    reviews = parquet_stream(spark, table_path(data_dir, "reviews"), REVIEWS_SCHEMA)
    lines = parquet_stream(spark, table_path(data_dir, "order_lines"), ORDER_LINES_SCHEMA)
    run_to_end(start_reviews_with_orders(reviews, lines, work_dir))
    return read_reviews_with_orders(spark, work_dir)


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return os.path.join(work_dir, "out", name), os.path.join(work_dir, "checkpoints", name)


STREAMING_REVIEWS_WITH_ORDERS_SQL = """
SELECT r.review_id, r.order_id, r.rating, coalesce(o.lines, 0) AS lines, o.order_total
FROM reviews r LEFT JOIN (SELECT order_id, count(*) AS lines, coalesce(sum(total_amount), 0)::DOUBLE AS order_total
                          FROM order_lines GROUP BY order_id) o ON o.order_id = r.order_id
"""
