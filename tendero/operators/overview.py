"""Headline KPIs, table sizes, previews and the overview's breakdowns.

Every aggregate here is a hash aggregate with a map-side partial phase, so the
shuffles carry pre-aggregated rows. Distinct counts are exact.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions import sum_or_zero

POSITIVE_LABEL = "Positivo"


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side as one row, without a join.

    Each frame contributes its own columns; the union carries nulls elsewhere
    and a final ``max`` per column keeps each frame's value.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


SALES_KPI_COLUMNS = ("total_sales", "total_orders", "total_customers", "avg_order_value")
REVIEW_KPI_COLUMNS = ("avg_rating", "positive_pct")


def _sales_totals(order_lines: DataFrame) -> DataFrame:
    """The sales KPIs plus ``transaction_rows``, from one scan of the order lines."""
    per_order = order_lines.groupBy("order_id", "customer_id").agg(
        F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    return per_order.agg(
        sum_or_zero("amount").alias("total_sales"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        (
            F.coalesce(F.sum(F.when(F.col("order_id").isNotNull(), F.col("amount"))), F.lit(0.0))
            / F.nullif(F.count_distinct("order_id"), F.lit(0))
        ).alias("avg_order_value"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("transaction_rows"),
    )


def sales_kpis(order_lines: DataFrame) -> DataFrame:
    """Total sales, distinct orders and customers, and average order value (per order).

    Lines are first summed per (order, customer), which the map side
    pre-aggregates; the distinct counts then run over that much smaller table.
    Amounts are summed as given (returns are negative). An order whose amounts
    are all null still counts, with value 0.
    """
    return _sales_totals(order_lines).select(*SALES_KPI_COLUMNS)


def _review_totals(reviews: DataFrame, positive: str = POSITIVE_LABEL) -> DataFrame:
    """The review KPIs plus ``review_rows``, from one scan of the reviews."""
    return reviews.agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        (
            F.lit(100.0)
            * F.sum(F.when(F.col("sentiment") == positive, 1).otherwise(0))
            / F.nullif(F.count(F.lit(1)), F.lit(0))
        ).alias("positive_pct"),
        F.count(F.lit(1)).alias("review_rows"),
    )


def review_kpis(reviews: DataFrame, positive: str = POSITIVE_LABEL) -> DataFrame:
    """Mean star rating and the percentage of all reviews labelled exactly ``positive``.

    Null or differently spelled labels count as not positive and stay in the
    denominator.
    """
    return _review_totals(reviews, positive).select(*REVIEW_KPI_COLUMNS)


def table_sizes(order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Row count of each input, every row included."""
    return order_lines.agg(F.lit("order_lines").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        reviews.agg(F.lit("reviews").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )


def overview_dashboard(order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """The six headline KPIs and both row counts as one row (one scan of each table)."""
    merged = merge_single_rows(_sales_totals(order_lines), _review_totals(reviews))
    return merged.select(*SALES_KPI_COLUMNS, *REVIEW_KPI_COLUMNS, "transaction_rows", "review_rows")


def preview(spark: SparkSession, path: str, n: int = 8, format: str = "parquet") -> DataFrame:
    """The first ``n`` rows of a stored table in stored order, with their position.

    Files are taken in path order and rows by their index inside the file, so
    the result does not depend on how Spark packs splits into partitions. Only
    the leading files are opened: the file listing is metadata, and each file
    read stops contributing once ``n`` rows are found.
    """
    table = spark.read.format(format).load(path)
    files = sorted(table.inputFiles())
    parts: list[DataFrame] = []
    found = 0
    for file_path in files:
        if found >= n:
            break
        rows = (
            table.where(F.col("_metadata.file_path").endswith(urlsplit(file_path).path))
            .select("*", F.col("_metadata.row_index").alias("_row_index"))
            .where(F.col("_row_index") < n - found)
        )
        parts.append(rows.withColumn("_offset", F.lit(found)))
        found += rows.count()
    if not parts:
        return table.select(F.lit(None).cast("int").alias("row_number"), "*").limit(0)
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.select(
        (F.col("_offset") + F.col("_row_index") + 1).cast("int").alias("row_number"),
        *table.columns,
    ).orderBy("row_number")


def preview_frame(df: DataFrame, n: int = 8, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a DataFrame, ordered by ``order_by`` for a repeatable result.

    Without an order the rows are whichever Spark reads first; ``preview``
    gives stored order for tables on disk.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def label_domain(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of ``col`` (cluster numbers, class labels)."""
    return df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col)


def sales_by_category(order_lines: DataFrame) -> DataFrame:
    """Sales, distinct orders and units per category as stored; null categories left out."""
    return (
        order_lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            sum_or_zero("total_amount").alias("total_sales"),
            F.count_distinct("order_id").alias("total_orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


def monthly_sales_trend(order_lines: DataFrame) -> DataFrame:
    """Sales, distinct orders and distinct customers per calendar month of order date."""
    return (
        order_lines.where(F.col("order_date").isNotNull())
        .withColumn("month", F.trunc(F.to_date("order_date"), "month"))
        .groupBy("month")
        .agg(
            sum_or_zero("total_amount").alias("total_sales"),
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
    )


def _with_share(counts: DataFrame, count_col: str) -> DataFrame:
    # The window runs over the already aggregated rows (one per value), not over the input.
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("pct", F.lit(100.0) * F.col(count_col) / total)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating and their share of all rated reviews."""
    counts = reviews.where(F.col("rating").isNotNull()).groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    return _with_share(counts, "reviews").select("rating", "reviews", "pct")


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per stored sentiment label (null included) and their share of all reviews."""
    counts = reviews.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    return _with_share(counts, "reviews").select("sentiment", "reviews", "pct")
