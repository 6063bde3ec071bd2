"""Who to write to, and whether customers stay in the segments that campaigns aim at."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import persona_strategy
from tendero.operators.accounts import latest_accounts
from tendero.operators.segments import assign_segments, customer_features, segment_customers, segment_personas
from tendero.sources.sinks import stored

YEAR = timedelta(days=365)


def campaign_audience(customers: DataFrame, log: DataFrame) -> DataFrame:
    """Segmented customers who agreed to marketing and have an e-mail address, with their campaign.

    Consent and address are those of the account's latest version alone: a customer
    who withdrew either is left out. Personas count all segmented customers.
    """
    blank = r"(?U)^\s*$"
    reachable = latest_accounts(log).where(F.col("marketing_opt_in") & ~F.col("email").rlike(blank))
    personas = segment_personas(customers).select("cluster", "persona", persona_strategy("persona").alias("strategy"))
    # One row per segment: sent to every task, since a join by segment would gather a third of all customers in one.
    return (
        customers.join(reachable.select("customer_id", "email"), "customer_id")
        .join(F.broadcast(personas), "cluster")
        .select("customer_id", "email", "total_spent", "order_count", "cluster_label", "persona", "strategy")
    )


def segment_migration(order_lines: DataFrame) -> DataFrame:
    """Each customer's segment and spending in the last 365 days and in the 365 days before.

    Segments are found in the earlier year; customers of the later year get the
    nearest of them, on the earlier year's scale. Segment and spending are null for a
    year without lines, and the segment also where a feature is. Lines without a date
    or customer count for nothing.
    """
    lines = order_lines.where("customer_id is not null")
    latest = order_lines.agg(F.max("order_date")).first()[0]
    ends = [F.lit(latest and str(latest - n * YEAR)).cast("timestamp_ntz") for n in range(3)]
    later, earlier = (
        stored(customer_features(lines.where((F.col("order_date") > start) & (F.col("order_date") <= end))), "year-features")
        for end, start in zip(ends, ends[1:], strict=False)
    )
    found = segment_customers(earlier)
    before = found.customers.select(
        "customer_id", F.col("cluster").alias("cluster_before"), F.col("total_spent").alias("spent_before")
    )
    nearest = assign_segments(later, found, earlier).withColumnRenamed("cluster", "cluster_after")
    after = later.select("customer_id", F.col("total_spent").alias("spent_after")).join(nearest, "customer_id", "left")
    return before.join(after, "customer_id", "full").select(
        "customer_id", "cluster_before", "cluster_after", "spent_before", "spent_after"
    )


def migration_counts(migration: DataFrame) -> DataFrame:
    """Customers per earlier and later segment; null stands for none."""
    return migration.groupBy("cluster_before", "cluster_after").agg(F.count("*").alias("customers"))
