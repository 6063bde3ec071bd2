"""Whether product rules mined from past orders still hold in the latest ones."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators import baskets as mb
from tendero.sources.sinks import stored

TEST_PERIOD = timedelta(days=90)


def itemset_orders(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """``(items, orders)``: how many baskets contain all items of each set; sets in none are left out.

    A set meets only the baskets that hold its first item.
    """
    keyed = itemsets.select("items", F.element_at("items", 1).alias("key"))
    contents = baskets.select(F.col("items").alias("basket"), F.explode("items").alias("key"))
    held = contents.join(keyed, "key").where(F.size(F.array_except("items", "basket")) == 0)
    return held.groupBy("items").agg(F.count("*").alias("orders"))


def backtest_rules(order_lines: DataFrame, period: timedelta = TEST_PERIOD) -> DataFrame:
    """Rules of the orders before the last ``period``, each with its measures within it.

    An order counts as placed at its earliest date; orders without a date are left
    out. ``holds`` tells whether a rule still passes the bounds on confidence and
    lift that it was found with.
    """
    dates = order_lines.where("order_id is not null").groupBy("order_id").agg(F.min("order_date").alias("placed"))
    latest = order_lines.agg(F.max("order_date")).first()[0]
    recent = F.col("placed") > F.lit(latest and latest - period)
    baskets = mb.order_baskets(order_lines).join(dates.where("placed is not null"), "order_id")
    baskets = stored(baskets.withColumn("recent", recent), "dated-baskets")
    rules = stored(mb.mine_rules(baskets.where("not recent").drop("placed", "recent")).filtered, "past-rules")

    tested = baskets.where("recent")
    n = tested.count()
    both = F.array_sort(F.concat("a_items", "c_items"))
    rules = rules.select("antecedents", "consequents", "confidence", "lift", "a_items", "c_items", both.alias("ac_items"))
    sets = rules.select(F.explode(F.array("a_items", "c_items", "ac_items")).alias("items")).distinct()
    orders = stored(itemset_orders(sets, tested), "tested-itemsets")
    for side in ("a", "c", "ac"):
        rules = rules.join(orders.toDF(f"{side}_items", f"n_{side}"), f"{side}_items", "left")
    counted = rules.fillna(0, ["n_a", "n_c", "n_ac"])
    passing = mb.filter_rules(counted.where("n_a > 0 and n_c > 0"), n).select("antecedents", "consequents", F.lit(True).alias("holds"))
    lift = F.try_divide(F.col("n_ac") * F.lit(float(n)), F.col("n_a").cast("double") * F.col("n_c"))
    return counted.join(passing, ["antecedents", "consequents"], "left").select(
        "antecedents",
        "consequents",
        "confidence",
        "lift",
        F.col("n_a").alias("test_orders"),
        F.try_divide("n_ac", "n_a").alias("test_confidence"),
        lift.alias("test_lift"),
        F.coalesce("holds", F.lit(False)).alias("holds"),
    )
