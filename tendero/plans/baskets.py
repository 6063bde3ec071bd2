"""Market-basket jobs over ``order_lines``: baskets, itemsets, rules and recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators import baskets as mb
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table

log = logging.getLogger(__name__)


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.order_baskets(read_table(spark, data_dir, "order_lines"))


def _mine(spark: SparkSession, data_dir: str, **params) -> mb.MiningResult:
    return mb.mine_rules(_baskets(spark, data_dir), **params)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The netted product set of every order."""
    return _baskets(spark, data_dir)


ORDER_BASKETS_SQL = """
WITH q AS (SELECT order_id, product_name, sum(quantity) AS qty FROM order_lines
           WHERE order_id IS NOT NULL AND product_name IS NOT NULL GROUP BY order_id, product_name)
SELECT order_id, list_sort(coalesce(list(product_name) FILTER (WHERE qty > 0), [])) AS items,
       CAST(count(*) FILTER (WHERE qty > 0) AS INTEGER) AS size
FROM q GROUP BY order_id
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of orders by netted basket size."""
    return mb.basket_size_distribution(_baskets(spark, data_dir))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH q AS (SELECT order_id, product_name, sum(quantity) AS qty FROM order_lines
           WHERE order_id IS NOT NULL AND product_name IS NOT NULL GROUP BY order_id, product_name),
b AS (SELECT order_id, CAST(count(*) FILTER (WHERE qty > 0) AS INTEGER) AS size FROM q GROUP BY order_id)
SELECT size, count(*) AS orders, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM b GROUP BY size
"""


def itemset_ctes(levels: int = 12) -> str:
    """SQL common table expressions ``nb(n)`` and ``itemsets(items, "count")`` at 1% support.

    Level k+1 extends each frequent k-itemset, basket by basket, with a larger
    frequent item and keeps the sets found in at least 1% of baskets (Apriori
    over per-basket id lists). ``levels`` bounds the itemset size.
    """
    parts = [
        """q AS (SELECT order_id, product_name, sum(quantity) AS qty FROM order_lines
           WHERE order_id IS NOT NULL AND product_name IS NOT NULL GROUP BY order_id, product_name)""",
        "i AS (SELECT order_id, product_name AS item FROM q WHERE qty > 0)",
        "nb AS (SELECT count(DISTINCT order_id) AS n FROM q)",
        """l1 AS (SELECT [item] AS items, item AS last, order_id FROM i
            WHERE item IN (SELECT item FROM i GROUP BY item HAVING count(*) * 100 >= (SELECT n FROM nb)))""",
    ]
    for k in range(2, levels + 1):
        parts.append(
            f"""l{k} AS (SELECT items, last, order_id FROM (
              SELECT list_append(l.items, i.item) AS items, i.item AS last, l.order_id,
                     count(*) OVER (PARTITION BY list_append(l.items, i.item)) AS c
              FROM l{k - 1} l JOIN i ON i.order_id = l.order_id AND i.item > l.last)
            WHERE c * 100 >= (SELECT n FROM nb))"""
        )
    union = " UNION ALL ".join(f"SELECT items, order_id FROM l{k}" for k in range(1, levels + 1))
    parts.append(f'itemsets AS (SELECT items, count(*) AS "count" FROM ({union}) GROUP BY items)')
    return ",\n".join(parts)


RULE_CTES = """
sp AS (SELECT items, "count" AS n_ac, unnest(range(1, (1 << len(items)) - 1)) AS m FROM itemsets WHERE len(items) >= 2),
r AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS a,
             list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS c, n_ac FROM sp),
rr AS (SELECT r.a, r.c, r.n_ac::DOUBLE AS n_ac, fa."count"::DOUBLE AS n_a, fc."count"::DOUBLE AS n_c, nb.n::DOUBLE AS n,
              r.n_ac AS k_ac, fa."count" AS k_a, fc."count" AS k_c, nb.n AS k
       FROM r JOIN itemsets fa ON fa.items = r.a JOIN itemsets fc ON fc.items = r.c, nb),
rules AS (SELECT a, c, k_ac, k_a, k_c, k,
       array_to_string(a, ', ') AS antecedents, array_to_string(c, ', ') AS consequents,
       n_a / n AS antecedent_support, n_c / n AS consequent_support, n_ac / n AS support,
       n_ac / n_a AS confidence, n_ac * n / (n_a * n_c) AS lift, 1.0::DOUBLE AS representativity,
       n_ac / n - (n_a / n) * (n_c / n) AS leverage,
       CASE WHEN k_ac = k_a THEN 'inf'::DOUBLE ELSE (1 - n_c / n) / (1 - n_ac / n_a) END AS conviction,
       CASE WHEN greatest((n_ac / n) * (1 - n_a / n), (n_a / n) * (n_c / n - n_ac / n)) = 0 THEN 0.0
            ELSE (n_ac / n - (n_a / n) * (n_c / n))
                 / greatest((n_ac / n) * (1 - n_a / n), (n_a / n) * (n_c / n - n_ac / n)) END AS zhangs_metric,
       (n_ac / n) / (n_a / n + n_c / n - n_ac / n) AS jaccard,
       CASE WHEN k_c = k THEN 0.0 ELSE (n_ac / n_a - n_c / n) / (1 - n_c / n) END AS certainty,
       (n_ac / n_a + n_ac / n_c) / 2 AS kulczynski
FROM rr),
filtered AS (SELECT * FROM rules WHERE k_ac * 10 >= 3 * k_a AND k_ac::HUGEINT * k >= 2 * k_a::HUGEINT * k_c)
"""

RULE_MEASURES = """antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
       representativity, leverage, conviction, zhangs_metric, jaccard, certainty, kulczynski"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product set in at least 1% of baskets, with count and support."""
    return _mine(spark, data_dir).itemsets


FREQUENT_ITEMSETS_SQL = f"""
WITH {itemset_ctes()}
SELECT items, CAST(len(items) AS INTEGER) AS size, "count", "count" / n AS support FROM itemsets, nb
"""


def association_rules_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule from the frequent itemsets, with all measures, before any cut."""
    return mb.rule_table(_mine(spark, data_dir).rules)


ASSOCIATION_RULES_ALL_SQL = f"""
WITH {itemset_ctes()}, {RULE_CTES}
SELECT {RULE_MEASURES} FROM rules
"""


def filtered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules meeting confidence 0.3 and lift 2.0, without the top-n cut."""
    return _mine(spark, data_dir).filtered.select("antecedents", "consequents", "support", "confidence", "lift")


FILTERED_RULES_SQL = f"""
WITH {itemset_ctes()}, {RULE_CTES}
SELECT antecedents, consequents, support, confidence, lift FROM filtered
"""


def market_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rules with the highest lift among those passing the bounds, with every measure.

    Logs the number of frequent itemsets and kept rules, and warns (does not
    fail) when nothing is frequent or no rule passes.
    """
    result = _mine(spark, data_dir)
    result.top = stored(result.top, "top-rules")
    summary = result.summary().first()
    if not summary["itemsets"]:
        log.warning("no frequent itemsets at this minimum support; lower it to find rules")
    elif not summary["rules"]:
        log.warning("no rule meets the confidence and lift bounds; lower them to see rules")
    log.info("frequent itemsets: %s, rules reported: %s", summary["itemsets"], summary["rules"])
    rules = stored(mb.rule_table(result.top), "association-rules")
    return rules.orderBy(F.desc("lift"), "antecedents", "consequents")


MARKET_BASKET_RULES_SQL = f"""
WITH {itemset_ctes()}, {RULE_CTES}
SELECT {RULE_MEASURES} FROM filtered ORDER BY lift DESC, antecedents, consequents LIMIT 20
"""


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of frequent itemsets and of reported rules, as one row."""
    return _mine(spark, data_dir).summary()


MINING_SUMMARY_SQL = f"""
WITH {itemset_ctes()}, {RULE_CTES}
SELECT (SELECT count(*) FROM itemsets) AS itemsets, (SELECT least(20, count(*)) FROM filtered) AS rules
"""


def top_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and lift of the ten strongest reported rules."""
    return mb.top_rule_labels(_mine(spark, data_dir).top, 10)


TOP_RULE_LABELS_SQL = f"""
WITH {itemset_ctes()}, {RULE_CTES},
top AS (SELECT * FROM filtered ORDER BY lift DESC, antecedents, consequents LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, antecedents, consequents) AS INTEGER) AS rank,
       left(antecedents, 20) || '→' || left(consequents, 15) AS label, lift
FROM top
"""


def product_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders containing each pair of products together."""
    return mb.product_pair_cooccurrence(_baskets(spark, data_dir))


PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH q AS (SELECT order_id, product_name, sum(quantity) AS qty FROM order_lines
           WHERE order_id IS NOT NULL AND product_name IS NOT NULL GROUP BY order_id, product_name),
i AS (SELECT order_id, product_name FROM q WHERE qty > 0)
SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS orders
FROM i x JOIN i y ON x.order_id = y.order_id AND x.product_name < y.product_name
GROUP BY 1, 2
"""


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products suggested to each order by the filtered rules its basket triggers."""
    result = _mine(spark, data_dir)
    return mb.basket_recommendations(result.baskets, result.filtered)


BASKET_RECOMMENDATIONS_SQL = f"""
WITH {itemset_ctes()}, {RULE_CTES},
b AS (SELECT order_id, list(item) AS items FROM i GROUP BY order_id),
hits AS (SELECT b.order_id, b.items, f.c, f.lift, f.confidence FROM b JOIN filtered f ON list_has_all(b.items, f.a)),
rec AS (SELECT order_id, unnest(c) AS product_name, items, lift, confidence FROM hits)
SELECT order_id, product_name, max(lift) AS best_lift, max(confidence) AS best_confidence
FROM rec WHERE NOT list_contains(items, product_name) GROUP BY order_id, product_name
"""
