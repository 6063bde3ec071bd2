"""Input jobs: reading order lines and reviews with declared schemas and checking required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.sources.tables import (
    ORDER_LINE_COLUMNS,
    REVIEW_COLUMNS,
    InputValidationError,
    missing_columns,
    read_table,
)


def validation_report(order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per input: ``table_name``, ``row_count`` and sorted ``missing_columns``."""
    parts = []
    for name, df, required in (
        ("order_lines", order_lines, ORDER_LINE_COLUMNS),
        ("reviews", reviews, REVIEW_COLUMNS),
    ):
        missing = missing_columns(df, required)
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            )
        )
    return parts[0].unionByName(parts[1])


def load_validated_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both inputs with declared schemas and report their sizes and missing columns.

    Raises ``InputValidationError`` naming the missing columns of both tables
    when either lacks a required column; no analysis runs then.
    """
    order_lines = read_table(spark, data_dir, "order_lines")
    reviews = read_table(spark, data_dir, "reviews")
    missing = {
        "order_lines": missing_columns(order_lines, ORDER_LINE_COLUMNS),
        "reviews": missing_columns(reviews, REVIEW_COLUMNS),
    }
    if any(missing.values()):
        raise InputValidationError(missing)
    return validation_report(order_lines, reviews)


LOAD_VALIDATED_INPUTS_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS row_count, []::VARCHAR[] AS missing_columns FROM order_lines
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS row_count, []::VARCHAR[] AS missing_columns FROM reviews
"""
