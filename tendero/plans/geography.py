"""Geography jobs: district rankings, scorecards, leading categories and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import geography as geo
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table


def sales_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 districts with the highest total sales, ranked."""
    return geo.sales_by_place(read_table(spark, data_dir, "order_lines"))


SALES_BY_PLACE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(total_sales, 6) DESC, place) AS INTEGER) AS rank, place, total_sales
FROM (SELECT place, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales
      FROM order_lines WHERE place IS NOT NULL GROUP BY place)
ORDER BY round(total_sales, 6) DESC, place LIMIT 15
"""


def geography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of the 15 top-selling districts: sales, orders, mean line amount, customers.

    The scorecard is also kept as a table under the shared work folder.
    """
    scorecard = geo.place_scorecard(read_table(spark, data_dir, "order_lines"))
    return stored(scorecard, "place-scorecard").orderBy("rank")


GEOGRAPHY_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY round(total_sales, 6) DESC, place) AS INTEGER) AS rank, place,
       round_even(total_sales, 0) AS total_sales, total_orders,
       round_even(avg_line_amount * 10, 0) / 10 AS avg_line_amount, unique_customers
FROM (SELECT place, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
             count(DISTINCT order_id) AS total_orders, avg(total_amount) AS avg_line_amount,
             count(DISTINCT customer_id) AS unique_customers
      FROM order_lines WHERE place IS NOT NULL GROUP BY place)
ORDER BY round(total_sales, 6) DESC, place LIMIT 15
"""


def place_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every category in every district."""
    return geo.place_category_sales(read_table(spark, data_dir, "order_lines"))


PLACE_CATEGORY_SALES_SQL = """
SELECT place, category, coalesce(sum(total_amount), 0)::DOUBLE AS sales
FROM order_lines WHERE place IS NOT NULL AND category IS NOT NULL GROUP BY place, category
"""


def leading_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling category of the 15 districts whose leading category sells most."""
    return geo.leading_category(read_table(spark, data_dir, "order_lines"))


LEADING_CATEGORY_SQL = """
WITH pc AS (SELECT place, category, coalesce(sum(total_amount), 0)::DOUBLE AS sales
            FROM order_lines WHERE place IS NOT NULL AND category IS NOT NULL GROUP BY place, category),
lead AS (SELECT place, category, sales FROM (
           SELECT *, row_number() OVER (PARTITION BY place ORDER BY round(sales, 6) DESC, category) AS pos FROM pc)
         WHERE pos = 1)
SELECT CAST(row_number() OVER (ORDER BY round(sales, 6) DESC, place) AS INTEGER) AS rank, place, category, sales
FROM lead ORDER BY round(sales, 6) DESC, place LIMIT 15
"""


def place_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded scorecard, leading category and sales rank of every district."""
    return geo.place_report(read_table(spark, data_dir, "order_lines"))


PLACE_REPORT_SQL = """
WITH stats AS (SELECT place, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
                      count(DISTINCT order_id) AS total_orders, avg(total_amount) AS avg_line_amount,
                      count(DISTINCT customer_id) AS unique_customers
               FROM order_lines WHERE place IS NOT NULL GROUP BY place),
pc AS (SELECT place, category, coalesce(sum(total_amount), 0)::DOUBLE AS sales
       FROM order_lines WHERE place IS NOT NULL AND category IS NOT NULL GROUP BY place, category),
lead AS (SELECT place, category, sales FROM (
           SELECT *, row_number() OVER (PARTITION BY place ORDER BY round(sales, 6) DESC, category) AS pos FROM pc)
         WHERE pos = 1)
SELECT s.place, s.total_sales, s.total_orders, s.avg_line_amount, s.unique_customers,
       l.category AS leading_category, l.sales AS leading_sales,
       CAST(row_number() OVER (ORDER BY round(s.total_sales, 6) DESC, s.place) AS INTEGER) AS sales_rank
FROM stats s LEFT JOIN lead l ON s.place = l.place
"""


def approx_customers_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per district (HyperLogLog sketch, within a few percent)."""
    return geo.approx_customers_per_place(read_table(spark, data_dir, "order_lines"))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per district."""
    return geo.approx_line_amount_quantiles(read_table(spark, data_dir, "order_lines"))
