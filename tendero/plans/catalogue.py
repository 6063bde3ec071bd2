"""Jobs joining order lines to the fixed lookup tables: districts and products."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import conform as cf
from tendero.operators import dimensions as dm
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table

log = logging.getLogger(__name__)


def sales_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, orders and customers per district zone, with sales per 1,000 inhabitants."""
    return dm.sales_by_zone(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "districts"))


SALES_BY_ZONE_SQL = """
WITH l AS (SELECT o.*, d.zone FROM order_lines o LEFT JOIN districts d ON o.place = d.place),
z AS (SELECT zone, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales, count(DISTINCT order_id) AS total_orders,
             count(DISTINCT customer_id) AS unique_customers, count(*) AS lines FROM l GROUP BY zone),
p AS (SELECT zone, count(*) AS districts, sum(population)::BIGINT AS population FROM districts GROUP BY zone)
SELECT coalesce(z.zone, p.zone) AS zone, coalesce(p.districts, 0) AS districts, p.population,
       coalesce(z.total_sales, 0.0) AS total_sales, coalesce(z.total_orders, 0) AS total_orders,
       coalesce(z.unique_customers, 0) AS unique_customers, coalesce(z.lines, 0) AS lines,
       1000.0 * coalesce(z.total_sales, 0.0) / p.population AS sales_per_1000
FROM z FULL JOIN p ON z.zone = p.zone
"""


def product_price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, sales and mean charged price of every catalogue product against its list price."""
    return dm.product_price_realization(
        read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "products")
    )


PRODUCT_PRICE_REALIZATION_SQL = """
WITH s AS (SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
                  avg(price) AS avg_price, count(*) AS lines
           FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.list_price, p.active, coalesce(s.lines, 0) AS lines,
       coalesce(s.units, 0) AS units, coalesce(s.total_sales, 0.0) AS total_sales, s.avg_price,
       100.0 * (s.avg_price - p.list_price) / p.list_price AS price_gap_pct
FROM products p LEFT JOIN s USING (product_id)
"""


def conformed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line in catalogue spelling, with flags for places and products that match nothing.

    The table and a report of what matched nothing, with line counts, are written to
    the shared work folder; the most frequent entries of the report are logged.
    """
    lines, products, districts = (read_table(spark, data_dir, n) for n in ("order_lines", "products", "districts"))
    conformed = stored(cf.conform_order_lines(lines, products, districts), "conformed-order-lines")
    unmatched = stored(cf.unmatched_values(conformed), "unmatched-values")
    for row in unmatched.orderBy("lines", ascending=False).limit(20).collect():
        log.info("no match: %s", row.asDict())
    return conformed



# White space as Unicode defines it.
_BLANKS = r"[\s\x0B\x{85}\p{Z}]"


def _key_sql(text: str) -> str:
    return f"regexp_replace(lower({text}), '^{_BLANKS}+|{_BLANKS}+$', '', 'g')"


CONFORMED_ORDER_LINES_SQL = f"""
WITH p AS (SELECT *, {_key_sql("product_name")} AS key FROM products),
named AS (SELECT key, min(product_id) AS product_id FROM p GROUP BY key),
d AS (SELECT {_key_sql("place")} AS key, min(place) AS place FROM districts GROUP BY 1),
l AS (SELECT o.*, d.place AS known_place, coalesce(i.product_id, n.product_id) AS found_id
      FROM order_lines o
      LEFT JOIN d ON d.key = {_key_sql("o.place")}
      LEFT JOIN products i ON i.product_id = o.product_id
      LEFT JOIN named n ON n.key = {_key_sql("o.product_name")})
SELECT l.customer_id, l.order_id, l.order_date, coalesce(l.found_id, l.product_id) AS product_id,
       CASE WHEN l.found_id IS NULL THEN l.product_name ELSE p.product_name END AS product_name,
       CASE WHEN l.found_id IS NULL THEN l.category ELSE p.category END AS category,
       l.price, l.quantity, l.total_amount, coalesce(l.known_place, l.place) AS place, l.email,
       l.known_place IS NOT NULL AS place_known, l.found_id IS NOT NULL AS product_known
FROM l LEFT JOIN products p ON p.product_id = l.found_id
"""
