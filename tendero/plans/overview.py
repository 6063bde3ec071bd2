"""Overview jobs: headline KPIs, table sizes, previews and breakdowns of the shop tables.

Each job takes ``(spark, data_dir)`` and reads ``order_lines`` and/or
``reviews`` from ``data_dir``. The SQL constants state the same results in
plain SQL over tables of the same names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import overview as ov
from tendero.sources.tables import read_table, table_path


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, orders, customers and average order value over all order lines."""
    return ov.sales_kpis(read_table(spark, data_dir, "order_lines"))


SALES_KPIS_SQL = """
SELECT coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       (SELECT avg(s) FROM (SELECT coalesce(sum(total_amount), 0) AS s FROM order_lines
                            WHERE order_id IS NOT NULL GROUP BY order_id)) AS avg_order_value
FROM order_lines
"""


def review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating and percentage of reviews labelled exactly 'Positivo'."""
    return ov.review_kpis(read_table(spark, data_dir, "reviews"))


REVIEW_KPIS_SQL = """
SELECT avg(rating)::DOUBLE AS avg_rating,
       100.0 * sum(CASE WHEN sentiment = 'Positivo' THEN 1 ELSE 0 END) / count(*) AS positive_pct
FROM reviews
"""


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of order_lines and reviews."""
    return ov.table_sizes(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "reviews"))


TABLE_SIZES_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS row_count FROM reviews
"""


def overview_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six headline KPIs plus the row count of each input, as one row."""
    return ov.overview_dashboard(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "reviews"))


OVERVIEW_DASHBOARD_SQL = """
SELECT s.*, r.*, (SELECT count(*) FROM order_lines) AS transaction_rows,
       (SELECT count(*) FROM reviews) AS review_rows
FROM (SELECT coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
             count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS total_customers,
             (SELECT avg(s) FROM (SELECT coalesce(sum(total_amount), 0) AS s FROM order_lines
                                  WHERE order_id IS NOT NULL GROUP BY order_id)) AS avg_order_value
      FROM order_lines) s,
     (SELECT avg(rating)::DOUBLE AS avg_rating,
             100.0 * sum(CASE WHEN sentiment = 'Positivo' THEN 1 ELSE 0 END) / count(*) AS positive_pct
      FROM reviews) r
"""


def order_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eight order lines in stored order, numbered from 1."""
    return ov.preview(spark, table_path(data_dir, "order_lines"), 8)


def reviews_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First eight reviews in stored order, numbered from 1."""
    return ov.preview(spark, table_path(data_dir, "reviews"), 8)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, orders and units per product category."""
    return ov.sales_by_category(read_table(spark, data_dir, "order_lines"))


SALES_BY_CATEGORY_SQL = """
SELECT category, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS units
FROM order_lines WHERE category IS NOT NULL GROUP BY category
"""


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, orders and customers per calendar month of order date."""
    return ov.monthly_sales_trend(read_table(spark, data_dir, "order_lines"))


MONTHLY_SALES_TREND_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month,
       coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star rating and their share."""
    return ov.rating_distribution(read_table(spark, data_dir, "reviews"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS reviews, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM reviews WHERE rating IS NOT NULL GROUP BY rating
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per stored sentiment label and their share."""
    return ov.sentiment_distribution(read_table(spark, data_dir, "reviews"))


SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment, count(*) AS reviews, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM reviews GROUP BY sentiment
"""
