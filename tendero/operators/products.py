"""Catalogue products after the sale: reviews of their orders, returns, and when customers need them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days on which a customer bought a product before a next purchase is predicted.
REGULAR_DAYS = 3


def review_scorecard(reviews: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews of the orders that had each product: their number, mean rating and positive share.

    A review counts once for each product of its order, returned or not. Reviews are
    summed per order first, so the join with the order's products carries no reviews.
    """
    per_order = (
        reviews.where("order_id is not null")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("stars"),
            F.count("rating").alias("rated"),
            F.count_if(F.col("sentiment") == "Positivo").alias("positive"),
        )
    )
    contents = order_lines.where("order_id is not null and product_id is not null").select("order_id", "product_id")
    sums = contents.distinct().join(per_order, "order_id").groupBy("product_id")
    sums = sums.agg(*[F.sum(c).alias(c) for c in ("n", "stars", "rated", "positive")])
    return products.join(sums, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        F.coalesce("n", F.lit(0)).alias("reviews"),
        F.try_divide("stars", "rated").alias("avg_rating"),
        (F.lit(100.0) * F.col("positive") / F.col("n")).alias("positive_pct"),
    )


def product_returns(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and sent back of each product, the share in percent, and the amount returned."""
    sold, returned = F.col("quantity") > 0, F.col("quantity") < 0
    sums = order_lines.where("product_id is not null").groupBy("product_id").agg(
        F.sum(F.when(sold, F.col("quantity"))).alias("sold"),
        F.sum(F.when(returned, -F.col("quantity"))).alias("returned"),
        F.sum(F.when(returned, -F.col("total_amount"))).alias("amount"),
    )
    units = [F.coalesce(c, F.lit(0)).alias(f"units_{c}") for c in ("sold", "returned")]
    return products.join(sums, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        *units,
        (F.lit(100.0) * F.coalesce("returned", F.lit(0)) / F.col("sold")).alias("return_pct"),
        F.coalesce("amount", F.lit(0.0)).alias("returned_amount"),
    )


def replenishment_reminders(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """When each customer will need a regularly bought, active product again.

    A purchase is an order in which the customer kept at least one unit. The median
    number of days between purchase days, added to the last one, gives the next;
    half a day is rounded up.
    """
    ids = ["customer_id", "order_id", "product_id"]
    kept = order_lines.dropna(subset=ids).groupBy(*ids).agg(F.sum("quantity").alias("units"), F.min("order_date").alias("at"))
    days = kept.where("units > 0 and at is not null").select("customer_id", "product_id", F.to_date("at").alias("day"))
    # A customer has at most one entry per calendar day.
    bought = days.groupBy("customer_id", "product_id").agg(F.sort_array(F.collect_set("day")).alias("days"))
    bought = bought.withColumn("n", F.size("days")).where(F.col("n") >= REGULAR_DAYS)
    gaps = F.zip_with(F.slice("days", 2, F.col("n") - 1), F.slice("days", 1, F.col("n") - 1), F.date_diff)
    bought = bought.withColumn("gaps", F.array_sort(gaps)).withColumn(
        "interval_days", F.expr("(gaps[(n - 2) div 2] + gaps[(n - 1) div 2]) / 2")
    )
    last = F.element_at("days", -1)
    return bought.join(products.where("active").select("product_id"), "product_id", "left_semi").select(
        "customer_id",
        "product_id",
        F.col("n").cast("bigint").alias("purchase_days"),
        "interval_days",
        last.alias("last_purchase"),
        F.date_add(last, F.ceil("interval_days").cast("int")).alias("next_purchase"),
    )
