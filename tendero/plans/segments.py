"""Segmentation jobs over ``order_lines`` (and ``reviews``): features, K-Means segments and their summaries.

Defaults: all four features, k = 3, ten restarts from seed 42.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import segments as sg
from tendero.plans.full_run import write_segmentation
from tendero.session import fresh_work_path
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(sg.customer_features(read_table(spark, data_dir, "order_lines")), "features")


def _segments(spark: SparkSession, data_dir: str) -> sg.Segmentation:
    return sg.segment_customers(_features(spark, data_dir))


_FEATURES_CTE = """
f AS (SELECT customer_id, coalesce(sum(total_amount), 0)::DOUBLE AS total_spent, avg(total_amount) AS avg_spent,
             count(DISTINCT order_id) AS order_count, count(DISTINCT category) AS unique_categories
      FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total spent, mean line amount, distinct orders and distinct categories."""
    return sg.customer_features(read_table(spark, data_dir, "order_lines"))


CUSTOMER_FEATURES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT * FROM f
"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features as population z-scores, the input of the clustering."""
    scaled = sg.standardize(_features(spark, data_dir), list(sg.FEATURES))
    return scaled.select("customer_id", *[f"z_{c}" for c in sg.FEATURES])


STANDARDIZED_FEATURES_SQL = f"""
WITH {_FEATURES_CTE},
k AS (SELECT * FROM f WHERE total_spent IS NOT NULL AND avg_spent IS NOT NULL AND order_count IS NOT NULL
                        AND unique_categories IS NOT NULL),
s AS (SELECT avg(total_spent) AS m1, stddev_pop(total_spent) AS s1, avg(avg_spent) AS m2, stddev_pop(avg_spent) AS s2,
             avg(order_count) AS m3, stddev_pop(order_count) AS s3,
             avg(unique_categories) AS m4, stddev_pop(unique_categories) AS s4 FROM k)
SELECT customer_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (total_spent - m1) / s1 END AS z_total_spent,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (avg_spent - m2) / s2 END AS z_avg_spent,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (order_count - m3) / s3 END AS z_order_count,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (unique_categories - m4) / s4 END AS z_unique_categories
FROM k, s
"""


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buying customer with its four features and K-Means segment.

    The segments and their summary are written as tables under the shared work folder.
    """
    out_dir = fresh_work_path(spark, "segmentation")
    write_segmentation(read_table(spark, data_dir, "order_lines"), out_dir)
    return spark.read.parquet(f"{out_dir}/customer_segments")


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the best of ten restarts for k = 2..8."""
    points = sg.elbow_curve(_features(spark, data_dir))
    return spark.createDataFrame(points, "k int, inertia double")


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and rounded mean features per segment."""
    return sg.segment_profiles(_segments(spark, data_dir).customers)


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP, potential or occasional persona of every segment."""
    return sg.segment_personas(_segments(spark, data_dir).customers)


def segment_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended action for each persona found among the segments."""
    return sg.segment_strategies(sg.segment_personas(_segments(spark, data_dir).customers))


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and order count of each clustered customer with its segment."""
    return sg.segment_points(_segments(spark, data_dir).customers)


def segment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume, mean rating and positive share per segment."""
    customers = _segments(spark, data_dir).customers
    return sg.segment_sentiment(customers, read_table(spark, data_dir, "reviews"))


def customer_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending features of each buying customer with its review count, mean rating and positive share."""
    return sg.customer_review_profile(
        sg.customer_features(read_table(spark, data_dir, "order_lines")), read_table(spark, data_dir, "reviews")
    )


CUSTOMER_REVIEW_PROFILE_SQL = f"""
WITH {_FEATURES_CTE},
r AS (SELECT customer_id, count(*) AS n, avg(rating) AS avg_rating,
             100.0 * sum(CASE WHEN sentiment = 'Positivo' THEN 1 ELSE 0 END) / count(*) AS positive_pct
      FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT f.customer_id, f.total_spent, f.order_count, coalesce(r.n, 0) AS reviews, r.avg_rating, r.positive_pct
FROM f LEFT JOIN r USING (customer_id)
"""


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month of first order and the percentage who placed a second order."""
    return sg.repeat_purchase_rate(read_table(spark, data_dir, "order_lines"))


REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (SELECT customer_id, min(order_date) AS first_order, count(DISTINCT order_id) AS orders
           FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT date_trunc('month', first_order)::DATE AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_pct
FROM c WHERE first_order IS NOT NULL GROUP BY 1
"""
