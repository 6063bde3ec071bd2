"""Jobs on catalogue products after the sale, and on the rules that offers are built on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import backtest as bt
from tendero.operators import products as pr
from tendero.plans.baskets import RULE_CTES, itemset_ctes
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table

log = logging.getLogger(__name__)


def product_review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers review the orders that contained each product, to find products that disappoint."""
    return pr.review_scorecard(*(read_table(spark, data_dir, n) for n in ("reviews", "order_lines", "products")))


PRODUCT_REVIEW_SCORECARD_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT p.product_id, any_value(p.product_name) AS product_name, any_value(p.category) AS category,
       count(r.review_id) AS reviews, avg(r.rating) AS avg_rating,
       100.0 * count(*) FILTER (WHERE r.sentiment = 'Positivo') / nullif(count(r.review_id), 0) AS positive_pct
FROM products p LEFT JOIN c USING (product_id) LEFT JOIN reviews r USING (order_id) GROUP BY p.product_id
"""


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers send back of each product and the sales lost by it."""
    return pr.product_returns(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "products"))


PRODUCT_RETURNS_SQL = """
WITH l AS (SELECT p.product_id, p.product_name, p.category, o.quantity AS q, o.total_amount
           FROM products p LEFT JOIN order_lines o USING (product_id)),
s AS (SELECT product_id, product_name, category, coalesce(sum(q) FILTER (WHERE q > 0), 0)::BIGINT AS units_sold,
             coalesce(-sum(q) FILTER (WHERE q < 0), 0)::BIGINT AS units_returned,
             coalesce(-sum(total_amount) FILTER (WHERE q < 0), 0)::DOUBLE AS returned_amount
      FROM l GROUP BY ALL)
SELECT product_id, product_name, category, units_sold, units_returned,
       100.0 * units_returned / nullif(units_sold, 0) AS return_pct, returned_amount
FROM s
"""


def replenishment_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to remind each customer of a product bought regularly; written to the shared work folder."""
    lines, products = read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "products")
    return stored(pr.replenishment_reminders(lines, products), "replenishment-reminders")


REPLENISHMENT_REMINDERS_SQL = """
WITH k AS (SELECT customer_id, order_id, product_id, min(order_date) AS placed FROM order_lines
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY ALL HAVING sum(quantity) > 0),
d AS (SELECT DISTINCT customer_id, product_id, placed::DATE AS day FROM k WHERE placed IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap FROM d)
SELECT customer_id, product_id, count(*) AS purchase_days, median(gap)::DOUBLE AS interval_days, max(day) AS last_purchase,
       max(day) + ceil(median(gap))::INTEGER AS next_purchase
FROM g JOIN products USING (product_id) WHERE active GROUP BY customer_id, product_id HAVING count(*) >= 3
"""


def basket_rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether rules mined from past orders still hold in the last 90 days.

    The tested rules are written to the shared work folder, and how many still hold is logged.
    """
    tested = stored(bt.backtest_rules(read_table(spark, data_dir, "order_lines")), "tested-rules")
    found, holding = tested.count(), tested.where("holds").count()
    if found:
        log.info("%d of %d rules still hold", holding, found)
    else:
        log.warning("the past orders give no rule to test")
    return tested


# The statements that mine rules read the past orders instead of all order lines.
BASKET_RULES_BACKTEST_SQL = f"""
WITH every AS (SELECT * FROM order_lines),
dated AS (SELECT order_id, min(order_date) > (SELECT max(order_date) - INTERVAL 90 DAY FROM every) AS recent
          FROM every WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(order_date) IS NOT NULL),
tested AS (SELECT order_id, coalesce(list(product_name) FILTER (WHERE qty > 0), []) AS basket FROM (
             SELECT order_id, product_name, sum(quantity) AS qty FROM every JOIN dated USING (order_id)
             WHERE recent AND product_name IS NOT NULL GROUP BY ALL) GROUP BY order_id),
past AS (SELECT e.* FROM every e JOIN dated USING (order_id) WHERE NOT recent),
{itemset_ctes().replace("FROM order_lines", "FROM past")}, {RULE_CTES},
t AS (SELECT f.antecedents, f.consequents, f.confidence, f.lift, (SELECT count(*) FROM tested) AS n,
             count(*) FILTER (WHERE list_has_all(basket, f.a)) AS n_a,
             count(*) FILTER (WHERE list_has_all(basket, f.c)) AS n_c,
             count(*) FILTER (WHERE list_has_all(basket, f.a) AND list_has_all(basket, f.c)) AS n_ac
      FROM filtered f LEFT JOIN tested ON true GROUP BY ALL)
SELECT antecedents, consequents, confidence, lift, n_a AS test_orders, n_ac / nullif(n_a, 0) AS test_confidence,
       n_ac * n / nullif(n_a * n_c, 0) AS test_lift,
       n_a > 0 AND n_c > 0 AND n_ac * 10 >= n_a * 3 AND n_ac * n >= 2 * n_a * n_c AS holds
FROM t
"""
