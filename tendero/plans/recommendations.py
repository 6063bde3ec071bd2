"""Recommendation jobs over ``order_lines`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import recommendations as rc
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table


def customer_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each customer, chosen by what customers with similar purchases bought.

    The table is written to the shared work folder and read back.
    """
    lines, products = (read_table(spark, data_dir, name) for name in ("order_lines", "products"))
    return stored(rc.recommend_products(lines, products), "recommendations")


CUSTOMER_PRODUCT_RECOMMENDATIONS_SQL = """
WITH owned AS (SELECT customer_id, product_id FROM order_lines
               WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
               GROUP BY customer_id, product_id HAVING sum(quantity) > 0),
owners AS (SELECT product_id, count(*) AS n FROM owned GROUP BY product_id),
shared AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS common
            FROM owned a JOIN owned b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
            GROUP BY a.product_id, b.product_id),
cosine AS (SELECT s.product_id, s.other_id, s.common / sqrt(p.n::DOUBLE * q.n) AS similarity
           FROM shared s JOIN owners p ON p.product_id = s.product_id JOIN owners q ON q.product_id = s.other_id),
scored AS (SELECT o.customer_id, c.other_id AS product_id, round(sum(c.similarity), 6) AS score
           FROM owned o JOIN cosine c ON c.product_id = o.product_id
           WHERE c.other_id IN (SELECT product_id FROM products WHERE active)
           GROUP BY o.customer_id, c.other_id),
ranked AS (SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank,
                  product_id, score
           FROM scored WHERE score > 0 AND (customer_id, product_id) NOT IN (SELECT (customer_id, product_id) FROM owned))
SELECT customer_id, rank::INTEGER AS rank, product_id, score FROM ranked WHERE rank <= 10
"""
