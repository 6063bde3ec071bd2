"""Order lines joined to the fixed lookup tables (districts, products).

Spark broadcasts a lookup table while its bytes stay under the session's threshold;
beyond that, adaptive execution splits the hot keys of a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import sum_or_zero


def sales_by_zone(order_lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Sales, orders and customers per zone of the districts table, and sales per 1,000 inhabitants.

    Lines are matched to districts by their place exactly as stored; lines
    whose place matches no district (other spellings, or no place) are
    reported together in one row with a null zone, so totals add up to all
    sales.
    """
    zones = districts.select("place", "zone")
    lines = order_lines.select("place", "order_id", "customer_id", "total_amount").join(zones, "place", "left")
    per_zone = lines.groupBy("zone").agg(
        sum_or_zero("total_amount").alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count(F.lit(1)).alias("lines"),
    )
    people = districts.groupBy("zone").agg(
        F.count(F.lit(1)).alias("districts"), F.sum("population").cast("bigint").alias("population")
    )
    return per_zone.join(people, "zone", "full").select(
        "zone",
        F.coalesce(F.col("districts"), F.lit(0)).cast("bigint").alias("districts"),
        "population",
        F.coalesce(F.col("total_sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.try_divide(F.lit(1000.0) * F.coalesce(F.col("total_sales"), F.lit(0.0)), F.col("population").cast("double")).alias(
            "sales_per_1000"
        ),
    )


def product_price_realization(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: units and sales, mean charged price, and its gap to the list price.

    Lines are pre-aggregated per ``product_id`` before meeting the catalogue,
    so a best-selling product is summed map-side rather than joined line by
    line. Products never sold get 0 units and sales; lines of products absent
    from the catalogue are not reported.
    """
    sold = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            sum_or_zero("total_amount").alias("total_sales"),
            F.avg(F.col("price").cast("double")).alias("avg_price"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    joined = products.select("product_id", "product_name", "category", "list_price", "active").join(
        sold, "product_id", "left"
    )
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "list_price",
        "active",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("total_sales"), F.lit(0.0)).alias("total_sales"),
        "avg_price",
        F.try_divide(F.lit(100.0) * (F.col("avg_price") - F.col("list_price")), F.col("list_price")).alias(
            "price_gap_pct"
        ),
    )
