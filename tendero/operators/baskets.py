"""Market-basket analysis: baskets, frequent itemsets and association rules.

* Baskets net returns against purchases per (order, product). The first
  aggregate is pre-aggregated map-side before its shuffle, so even an order
  with a huge number of lines reaches the shuffle as one row per product and
  partition; the second gathers each order's few netted products.
* Frequent itemsets grow by one item per level. A level is one count of the
  candidates that baskets really hold, added up before the shuffle, and a join
  that keeps the baskets of frequent ones. Both spill to disk, so no task needs
  all baskets of an item in memory.
* Rules are every split of a frequent itemset into two non-empty sides (not
  only single-item consequents), generated per itemset with bit masks and
  priced with two equi-joins back onto the itemsets. All measures come from
  integer counts, so a rule and its mirror get exactly the same lift.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import exact_at_least, itemset_text, min_count_for_share, rule_label
from tendero.operators.overview import merge_single_rows
from tendero.sources.sinks import discard, stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
MIN_LIFT = 2.0
TOP_RULES = 20
# Baskets that get their recommendations in one task.
TASK_BASKETS = 50_000

RULE_COLUMNS = (
    "antecedents",
    "consequents",
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
)


def order_baskets(order_lines: DataFrame, item: str = "product_name") -> DataFrame:
    """One row per order: the sorted, distinct items whose summed quantity is above 0.

    Lines with a null order or item are ignored. Returns cancel purchases; an
    order left empty keeps an empty basket, which still counts towards N.
    """
    lines = order_lines.where(F.col("order_id").isNotNull() & F.col(item).isNotNull()).select(
        "order_id", F.col(item).alias("_item"), "quantity"
    )
    per_item = lines.groupBy("order_id", "_item").agg(F.sum("quantity").alias("_qty"))
    baskets = per_item.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_qty") > 0, F.col("_item")))).alias("items")
    )
    return baskets.select("order_id", "items", F.size("items").cast("int").alias("size"))


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Number and share of baskets by size, empty baskets included."""
    counts = baskets.groupBy("size").agg(F.count(F.lit(1)).alias("orders"))
    # One row per basket size, so the total's window is tiny.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("size", "orders", (F.lit(100.0) * F.col("orders") / total).alias("pct"))


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT, n_baskets: int | None = None) -> DataFrame:
    """Every itemset contained in at least ``min_support * N`` baskets, compared exactly.

    Columns: ``items`` (sorted), ``size``, ``count`` and ``support = count / N``.
    ``n_baskets`` may be passed when already counted.
    """
    n = baskets.count() if n_baskets is None else n_baskets
    spark = baskets.sparkSession
    schema = "items array<string>, size int, count bigint, support double"
    if n == 0:
        return spark.createDataFrame([], schema)
    min_count = max(1, min_count_for_share(min_support, n))
    if min_count > n:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, _grown_itemsets(baskets, min_count)).select(
        "items",
        F.size("items").cast("int").alias("size"),
        "count",
        (F.col("count") / F.lit(float(n))).alias("support"),
    )


def _grown_itemsets(baskets: DataFrame, min_count: int) -> list[DataFrame]:
    """Itemsets ``(items, count)`` in at least ``min_count`` baskets, one table per size.

    An open row stands for the baskets that hold ``items`` and, of the frequent
    items that sort after them, exactly ``rest``. Each set is reached only through
    its sorted prefix, so it is counted once per basket.
    """
    held = baskets.select("order_id", F.explode("items").alias("item"))
    frequent = held.groupBy("item").agg(F.count("*").alias("count")).where(F.col("count") >= min_count)
    frequent = stored(frequent, "frequent-items")
    kept = held.join(frequent.select("item"), "item").groupBy("order_id")
    kept = kept.agg(F.array_sort(F.collect_list("item")).alias("rest"))
    whole = kept.groupBy("rest").agg(F.count("*").alias("baskets"))
    whole = whole.select(F.array().cast("array<string>").alias("items"), "rest", "baskets")
    opened = stored(_one_item_longer(whole).where(F.size("rest") > 0), "open-baskets")
    levels = [frequent.select(F.array("item").alias("items"), "count")]
    while True:
        grown = _one_item_longer(opened)
        counts = grown.groupBy("items").agg(F.sum("baskets").alias("count")).where(F.col("count") >= min_count)
        counts = stored(counts, "itemsets-of-one-size")
        if counts.isEmpty():
            discard(opened, counts)
            return levels
        levels.append(counts)
        longer = grown.where(F.size("rest") > 0).join(counts.select("items"), "items", "left_semi")
        last, opened = opened, stored(longer.groupBy("items", "rest").agg(F.sum("baskets").alias("baskets")), "open-baskets")
        discard(last)


def _one_item_longer(opened: DataFrame) -> DataFrame:
    """Every open row once per item of ``rest``, with that item moved to ``items``."""
    return opened.select("items", "rest", "baskets", F.posexplode("rest").alias("at", "item")).select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def _split(items, mask, keep_bit: int):
    return F.filter(items, lambda x, i: F.bit_get(mask, i) == F.lit(keep_bit))


def association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Every rule A -> C from every frequent itemset of two or more items, with all measures.

    An itemset of m items gives 2^m - 2 rules: each mask from 1 to 2^m - 2
    sends the items whose bit is set to the antecedent and the rest to the
    consequent. The supports of both sides are looked up by joining on the
    sorted item arrays (every subset of a frequent itemset is frequent).
    Besides the measure columns the result keeps ``a_items``, ``c_items`` and
    the integer counts ``n_a``, ``n_c``, ``n_ac`` for exact filtering.
    """
    n = float(n_baskets)
    multi = itemsets.where(F.col("size") >= 2).select("items", F.col("count").alias("n_ac"), "size")
    masks = multi.select(
        "items",
        "n_ac",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.expr("shiftleft(CAST(1 AS BIGINT), size) - 2"))).alias("_mask"),
    )
    splits = masks.select(
        _split(F.col("items"), F.col("_mask"), 1).alias("a_items"),
        _split(F.col("items"), F.col("_mask"), 0).alias("c_items"),
        "n_ac",
    )
    counts = itemsets.select("items", "count")
    with_a = splits.join(counts.toDF("a_items", "n_a"), "a_items")
    rules = with_a.join(counts.toDF("c_items", "n_c"), "c_items")

    # Measures are built in stages (supports, then leverage and Zhang's divisor,
    # then the rest) so that each projection stays small enough for whole-stage
    # code generation; written as one projection, the repeated sub-expressions
    # exceed the JVM's method size limit and Spark falls back to interpreting.
    n_a, n_c, n_ac = (F.col(c).cast("double") for c in ("n_a", "n_c", "n_ac"))
    base = rules.select(
        "a_items",
        "c_items",
        "n_a",
        "n_c",
        "n_ac",
        (n_a / n).alias("antecedent_support"),
        (n_c / n).alias("consequent_support"),
        (n_ac / n).alias("support"),
        (n_ac / n_a).alias("confidence"),
        (n_ac * F.lit(n) / (n_a * n_c)).alias("lift"),
        ((n_ac / n_a + n_ac / n_c) / 2.0).alias("kulczynski"),
    )
    s_a, s_c, s, confidence = (F.col(c) for c in ("antecedent_support", "consequent_support", "support", "confidence"))
    staged = base.select(
        "*",
        (s - s_a * s_c).alias("leverage"),
        F.greatest(s * (F.lit(1.0) - s_a), s_a * (s_c - s)).alias("_zhang_div"),
    )
    leverage, zhang_div = F.col("leverage"), F.col("_zhang_div")
    return staged.select(
        itemset_text("a_items").alias("antecedents"),
        itemset_text("c_items").alias("consequents"),
        "antecedent_support",
        "consequent_support",
        "support",
        "confidence",
        "lift",
        F.lit(1.0).alias("representativity"),
        "leverage",
        F.when(F.col("n_ac") == F.col("n_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - s_c) / (F.lit(1.0) - confidence))
        .alias("conviction"),
        F.when(zhang_div == 0, F.lit(0.0)).otherwise(leverage / zhang_div).alias("zhangs_metric"),
        (s / (s_a + s_c - s)).alias("jaccard"),
        F.when(F.col("n_c") == F.lit(n_baskets), F.lit(0.0))
        .otherwise((confidence - s_c) / (F.lit(1.0) - s_c))
        .alias("certainty"),
        "kulczynski",
        "a_items",
        "c_items",
        "n_a",
        "n_c",
        "n_ac",
    )


def filter_rules(
    rules: DataFrame, n_baskets: int, min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Rules with confidence >= min_confidence and lift >= min_lift, both bounds inclusive.

    Compared as exact ratios of counts: n_ac / n_a and n_ac * N / (n_a * n_c).
    """
    conf_ok = exact_at_least(F.col("n_ac"), F.col("n_a"), min_confidence)
    lift_ok = exact_at_least(
        F.col("n_ac").cast("decimal(38,0)") * F.lit(n_baskets).cast("decimal(38,0)"),
        F.col("n_a").cast("decimal(38,0)") * F.col("n_c").cast("decimal(38,0)"),
        min_lift,
    )
    return rules.where(conf_ok & lift_ok)


def top_rules(rules: DataFrame, n: int = TOP_RULES) -> DataFrame:
    """The n rules with the highest lift, ties by antecedents then consequents ascending."""
    return rules.orderBy(F.col("lift").desc(), F.col("antecedents").asc(), F.col("consequents").asc()).limit(n)


def rule_table(rules: DataFrame) -> DataFrame:
    """Only the published rule columns, in order."""
    return rules.select(*RULE_COLUMNS)


def top_rule_labels(top: DataFrame, n: int = 10) -> DataFrame:
    """Short labels and lift of the first n rules of a ranked rule table."""
    order = [F.col("lift").desc(), F.col("antecedents").asc(), F.col("consequents").asc()]
    return (
        top.orderBy(*order)
        .limit(n)
        .select(
            # Numbering over the n rows kept by the limit.
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            rule_label("antecedents", "consequents").alias("label"),
            "lift",
        )
    )


def product_pair_cooccurrence(baskets: DataFrame) -> DataFrame:
    """Number of baskets containing each unordered pair of distinct products.

    Pairs are formed inside each basket after it is reduced to distinct
    products, so a basket emits at most P(P-1)/2 pairs for a catalogue of P
    names, however many lines the order has; the map side pre-aggregates
    them before the shuffle by pair.
    """
    items = F.col("items")
    size = F.size(items)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda i: F.transform(
                F.slice(items, i + 1, size - i), lambda b: F.struct(F.element_at(items, i).alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        baskets.where(F.size("items") >= 2)
        .select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def basket_recommendations(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Products suggested to each order by the rules whose antecedent its basket contains.

    Instead of pairing every basket with every rule, each rule is keyed by its
    first antecedent item and joined to the baskets' exploded items; only
    baskets holding that item are then checked for the rest of the antecedent.
    """
    # Stored, so that Spark knows their size and broadcasts them where they fit.
    keyed_rules = stored(
        rules.select(F.element_at("a_items", 1).alias("_key"), "a_items", "c_items", "lift", "confidence"), "keyed-rules"
    )
    # Dealt by order in tasks of bounded size; the many suggestions then need no shuffle of their own.
    dealt = baskets.repartition(baskets.count() // TASK_BASKETS + 1, "order_id")
    basket_items = dealt.where(F.size("items") > 0).select(
        "order_id", "items", F.explode("items").alias("_key")
    )
    applying = basket_items.join(keyed_rules, "_key").where(F.size(F.array_except("a_items", "items")) == 0)
    return (
        applying.select(
            "order_id", F.explode(F.array_except("c_items", "items")).alias("product_name"), "lift", "confidence"
        )
        .groupBy("order_id", "product_name")
        .agg(F.max("lift").alias("best_lift"), F.max("confidence").alias("best_confidence"))
    )


@dataclass
class MiningResult:
    """Everything one run of the rule miner produces."""

    n_baskets: int
    baskets: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    filtered: DataFrame
    top: DataFrame

    def summary(self) -> DataFrame:
        """One row: number of frequent itemsets and number of reported (top-n) rules."""
        return merge_single_rows(
            self.itemsets.agg(F.count(F.lit(1)).alias("itemsets")),
            self.top.agg(F.count(F.lit(1)).alias("rules")),
        )


def mine_rules(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
    top_n: int = TOP_RULES,
) -> MiningResult:
    """Baskets to itemsets, rules, filtered rules and the top-n table.

    The baskets are stored while they are counted and mined, and the
    itemsets while rules are derived from them.
    """
    baskets = stored(baskets, "baskets")
    n = baskets.count()
    itemsets = stored(frequent_itemsets(baskets, min_support, n), "itemsets")
    rules = association_rules(itemsets, n)
    filtered = filter_rules(rules, n, min_confidence, min_lift)
    return MiningResult(n, baskets, itemsets, rules, filtered, top_rules(filtered, top_n))
