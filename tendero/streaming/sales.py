"""Sales KPIs kept up to date over order lines arriving as a stream.

Sums are ordinary streaming aggregations. Exact distinct counts (orders,
customers) come from a streaming ``dropDuplicates`` on (key, value) that
emits a 1 the first time a pair is seen: the de-duplication state is
partitioned by the pair's hash across the state store, so it grows with the
number of distinct values but never piles into one task. Amounts and these
first-seen markers are unioned into one aggregation, so each job is a single
query with one checkpoint and all its measures move together.

No watermark is set: late rows must update the day (or district) they belong
to, and nothing is dropped for lateness. State for the daily table is bounded
by calendar days times districts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions import sum_or_zero
from tendero.operators.overview import merge_single_rows
from tendero.session import fresh_work_path
from tendero.sources.tables import ORDER_LINES_SCHEMA, table_path
from tendero.streaming.sources import parquet_stream, read_latest, run_to_end, start_upsert_query


def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return os.path.join(work_dir, "out", name), os.path.join(work_dir, "checkpoints", name)


def _measures(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One stream of per-row contributions: amounts from every row, plus a 1 for each
    first-seen (keys, order) and (keys, customer) pair.

    The two de-duplications keep their state in the state store, partitioned by
    the pair; the union then feeds a single aggregation, so all measures
    advance in the same micro-batch and share one checkpoint.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    no_amount = F.lit(None).cast("double")
    amounts = lines.select(
        *keys,
        F.col("total_amount").cast("double").alias("amount"),
        F.when(F.col("order_id").isNotNull(), F.col("total_amount").cast("double")).alias("order_amount"),
        zero.alias("new_order"),
        zero.alias("new_customer"),
    )
    orders = (
        lines.where(F.col("order_id").isNotNull())
        .dropDuplicates([*keys, "order_id"])
        .select(*keys, no_amount.alias("amount"), no_amount.alias("order_amount"), one.alias("new_order"), zero.alias("new_customer"))
    )
    customers = (
        lines.where(F.col("customer_id").isNotNull())
        .dropDuplicates([*keys, "customer_id"])
        .select(*keys, no_amount.alias("amount"), no_amount.alias("order_amount"), zero.alias("new_order"), one.alias("new_customer"))
    )
    return amounts.unionByName(orders).unionByName(customers)


def start_sales_kpis(lines: DataFrame, work_dir: str, available_now: bool = True):
    """Start the query behind the headline sales KPIs; its state lives under ``work_dir``."""
    totals = _measures(lines, []).agg(
        sum_or_zero("amount").alias("total_sales"),
        sum_or_zero("order_amount").alias("order_amount"),
        F.sum("new_order").alias("total_orders"),
        F.sum("new_customer").alias("total_customers"),
    )
    return [
        start_upsert_query(totals, *_paths(work_dir, "sales_kpis"), name=f"sales_kpis_{os.path.basename(work_dir)}",
                           available_now=available_now)
    ]


def read_sales_kpis(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current headline KPIs: sales, distinct orders and customers, and average order value."""
    row = read_latest(
        spark,
        _paths(work_dir, "sales_kpis")[0],
        [],
        "total_sales double, order_amount double, total_orders bigint, total_customers bigint",
    )
    n_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    filled = merge_single_rows(row)
    return filled.select(
        F.coalesce(F.col("total_sales"), F.lit(0.0)).alias("total_sales"),
        n_orders.alias("total_orders"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.try_divide(F.coalesce(F.col("order_amount"), F.lit(0.0)), F.nullif(n_orders, F.lit(0)).cast("double")).alias(
            "avg_order_value"
        ),
    )


def start_place_sales(lines: DataFrame, work_dir: str, available_now: bool = True):
    """Start the query behind the per-district sales table."""
    per_place = (
        _measures(lines.where(F.col("place").isNotNull()), ["place"])
        .groupBy("place")
        .agg(
            sum_or_zero("amount").alias("total_sales"),
            F.sum("new_order").alias("total_orders"),
            F.sum("new_customer").alias("unique_customers"),
        )
    )
    return [
        start_upsert_query(per_place, *_paths(work_dir, "place_sales"), name=f"place_sales_{os.path.basename(work_dir)}",
                           available_now=available_now)
    ]


def read_place_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current per-district sales, distinct orders and distinct customers."""
    return read_latest(
        spark,
        _paths(work_dir, "place_sales")[0],
        ["place"],
        "place string, total_sales double, total_orders bigint, unique_customers bigint",
    )


def start_daily_sales(lines: DataFrame, work_dir: str, available_now: bool = True):
    """Start the query behind daily sales per district; late rows update their own day."""
    daily = (
        lines.where(F.col("order_date").isNotNull() & F.col("place").isNotNull())
        .groupBy(F.to_date("order_date").alias("day"), "place")
        .agg(sum_or_zero("total_amount").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
    )
    return [
        start_upsert_query(daily, *_paths(work_dir, "daily"), name=f"daily_sales_{os.path.basename(work_dir)}",
                           available_now=available_now)
    ]


def read_daily_sales(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current daily sales and line counts per district."""
    return read_latest(
        spark, _paths(work_dir, "daily")[0], ["day", "place"], "day date, place string, total_sales double, lines bigint"
    )


def _run(spark: SparkSession, data_dir: str, name: str, start, read) -> DataFrame:
    work_dir = fresh_work_path(spark, name)
    lines = parquet_stream(spark, table_path(data_dir, "order_lines"), ORDER_LINES_SCHEMA)
    run_to_end(start(lines, work_dir))
    return read(spark, work_dir)


def streaming_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``order_lines`` to the end and return the resulting headline sales KPIs."""
    return _run(spark, data_dir, "streaming_sales_kpis", start_sales_kpis, read_sales_kpis)


def streaming_place_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``order_lines`` to the end and return the resulting per-district sales table."""
    return _run(spark, data_dir, "streaming_place_sales", start_place_sales, read_place_sales)


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``order_lines`` to the end and return the resulting daily sales per district."""
    return _run(spark, data_dir, "streaming_daily_sales", start_daily_sales, read_daily_sales)


STREAMING_SALES_KPIS_SQL = """
SELECT coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       (SELECT avg(s) FROM (SELECT coalesce(sum(total_amount), 0) AS s FROM order_lines
                            WHERE order_id IS NOT NULL GROUP BY order_id)) AS avg_order_value
FROM order_lines
"""

STREAMING_PLACE_SALES_SQL = """
SELECT place, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM order_lines WHERE place IS NOT NULL GROUP BY place
"""

STREAMING_DAILY_SALES_SQL = """
SELECT CAST(order_date AS DATE) AS day, place, coalesce(sum(total_amount), 0)::DOUBLE AS total_sales,
       count(*) AS lines
FROM order_lines WHERE order_date IS NOT NULL AND place IS NOT NULL GROUP BY 1, 2
"""
