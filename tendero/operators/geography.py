"""District (place) rankings, scorecards and leading categories.

Places and categories are grouping keys compared exactly as stored. One
district may hold a large share of all lines; every aggregate here has a
map-side partial phase, and exact distinct counts are spread over
(place, value) keys before the final count, so a hot district does not pile
its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import round_half_even, sum_or_zero

TOP_PLACES = 15


def place_stats(order_lines: DataFrame) -> DataFrame:
    """Per non-null place: total sales, distinct orders, mean line amount, distinct customers."""
    return (
        order_lines.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(
            sum_or_zero("total_amount").alias("total_sales"),
            F.count_distinct("order_id").alias("total_orders"),
            F.avg(F.col("total_amount").cast("double")).alias("avg_line_amount"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def money_order(c: str) -> Column:
    """Sort key for a money total: rounded to 6 decimals, so sums that are equal in cents tie
    whatever order their floating-point terms were added in."""
    return F.round(F.col(c), 6)


def top_places(df: DataFrame, n: int = TOP_PLACES, by: str = "total_sales") -> DataFrame:
    """The ``n`` rows with the highest ``by``, ties by place ascending, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of n rows per partition; the final numbering runs over those n rows only.
    """
    order = [money_order(by).desc(), F.col("place").asc()]
    top = df.orderBy(*order).limit(n)
    # The numbering window spans only the n rows kept by the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sales_by_place(order_lines: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """The n places with the highest total sales, ranked."""
    sales = (
        order_lines.where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(sum_or_zero("total_amount").alias("total_sales"))
    )
    return top_places(sales, n).select("rank", "place", "total_sales")


def place_scorecard(order_lines: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Top n places by unrounded sales, then sales rounded to 0 and mean line amount to 1 decimal."""
    top = top_places(place_stats(order_lines), n)
    return top.select(
        "rank",
        "place",
        round_half_even("total_sales", 0).alias("total_sales"),
        "total_orders",
        round_half_even("avg_line_amount", 1).alias("avg_line_amount"),
        "unique_customers",
    )


def place_category_sales(order_lines: DataFrame) -> DataFrame:
    """Sales of every (place, category) pair with both non-null."""
    return (
        order_lines.where(F.col("place").isNotNull() & F.col("category").isNotNull())
        .groupBy("place", "category")
        .agg(sum_or_zero("total_amount").alias("sales"))
    )


def leading_categories(order_lines: DataFrame) -> DataFrame:
    """Best-selling category of every place, ties by category ascending.

    Planned as a per-place top-1 (``WindowGroupLimit``) over the small
    place-by-category table.
    """
    w = Window.partitionBy("place").orderBy(money_order("sales").desc(), F.col("category").asc())
    return (
        place_category_sales(order_lines)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .drop("_pos")
    )


def leading_category(order_lines: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Leading category of the n places whose leading category sells most."""
    leaders = leading_categories(order_lines)
    return top_places(leaders, n, by="sales").select("rank", "place", "category", "sales")


def place_report(order_lines: DataFrame) -> DataFrame:
    """Every place: unrounded scorecard, leading category and its sales, and sales rank."""
    stats = place_stats(order_lines)
    leaders = leading_categories(order_lines).select(
        "place", F.col("category").alias("leading_category"), F.col("sales").alias("leading_sales")
    )
    # Ranked over the aggregated table: one row per place, not per line.
    rank = F.row_number().over(Window.orderBy(money_order("total_sales").desc(), F.col("place").asc()))
    return (
        stats.join(leaders, "place", "left")
        .withColumn("sales_rank", rank.cast("int"))
        .select(
            "place",
            "total_sales",
            "total_orders",
            "avg_line_amount",
            "unique_customers",
            "leading_category",
            "leading_sales",
            "sales_rank",
        )
    )


def approx_customers_per_place(order_lines: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per place, in bounded memory per place.

    A place keeps a sketch of at most 2 ** ``log_buckets`` buckets, whatever its row
    count; by default the standard error is below 1%. Small numbers of customers are
    kept apart by longer hashes, so they come out exact but for very rare collisions.
    """
    sketch = F.hll_sketch_agg("customer_id", log_buckets)
    estimate = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return order_lines.where("place is not null").groupBy("place").agg(estimate.alias("estimated_customers"))


def approx_line_amount_quantiles(order_lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per place.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per place whose rank
    error is at most n / accuracy: 0.1% of the place's lines by default, ten
    times inside a 1% tolerance, with a summary that grows only
    logarithmically with the number of lines.
    """
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9], accuracy)
    return (
        order_lines.where(F.col("place").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("place", "lines", F.col("_q")[0].alias("median_amount"), F.col("_q")[1].alias("p90_amount"))
    )
