"""Chance that a customer orders again within 90 days, learned from earlier purchases."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.sources.sinks import stored

HORIZON = timedelta(days=90)
# Orders are also counted over these last days before the scoring time.
RECENT_DAYS = (30, 90, 365)
FEATURES = ("orders", *(f"orders_{days}" for days in RECENT_DAYS), "since_last", "since_first")


def purchases(order_lines: DataFrame) -> DataFrame:
    """``(customer_id, order_id, order_date)``, once each, for lines with a customer and a date."""
    return (
        order_lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_id", "order_date")
        .distinct()
    )


def purchase_history(bought: DataFrame, as_of: datetime) -> DataFrame:
    """Features of every customer with a purchase at or before ``as_of``, from those purchases alone.

    Numbers of orders and days are taken as logarithms.
    """
    past = bought.where(F.col("order_date") <= F.lit(as_of))
    # Orders first: one of many lines and dates counts once, and a large customer is spread over tasks.
    orders = past.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )

    def count_since(start: datetime | None) -> F.Column:
        kept = F.col("order_id").isNotNull()
        return F.log1p(F.count_if(kept if start is None else kept & (F.col("last") > F.lit(start))))

    def days_since(when: F.Column) -> F.Column:
        return F.log1p(F.greatest(F.datediff(F.lit(as_of), when), F.lit(0)))

    return orders.groupBy("customer_id").agg(
        count_since(None).alias("orders"),
        *[count_since(as_of - timedelta(days=days)).alias(f"orders_{days}") for days in RECENT_DAYS],
        days_since(F.max("last")).alias("since_last"),
        days_since(F.min("first")).alias("since_first"),
    )


def with_outcome(customers: DataFrame, bought: DataFrame, as_of: datetime, until: datetime) -> DataFrame:
    """Add ``bought_again``: whether a purchase follows ``as_of``, up to ``until``."""
    later = bought.where((F.col("order_date") > F.lit(as_of)) & (F.col("order_date") <= F.lit(until)))
    again = later.select("customer_id").distinct().withColumn("again", F.lit(True))
    return customers.join(again, "customer_id", "left").select(
        *customers.columns, F.coalesce("again", F.lit(False)).alias("bought_again")
    )


def repurchase_propensity(order_lines: DataFrame) -> DataFrame:
    """``(as_of, customer_id, probability, bought_again)`` at the latest order date and 90 days before it.

    Each time is scored by a logistic regression on what customers had bought 90
    days earlier and whether they bought again by then, so it never sees a later
    row. ``bought_again`` shows the outcome for the earlier time and is null for the
    latest one. Customers appear from their first purchase on. Where the earlier
    customers all did the same, or there were none, everyone gets their share of
    buyers, or one half.
    """
    bought = stored(purchases(order_lines), "purchases")
    latest = bought.agg(F.max("order_date")).first()[0]
    schema = "as_of timestamp_ntz, customer_id bigint, probability double, bought_again boolean"
    if latest is None:
        return order_lines.sparkSession.createDataFrame([], schema)
    known = with_outcome(_scored(bought, latest - HORIZON), bought, latest - HORIZON, latest)
    coming = _scored(bought, latest).withColumn("bought_again", F.lit(None).cast("boolean"))
    return known.unionByName(coming).select("as_of", "customer_id", "probability", "bought_again")


def ranking_quality(scored: DataFrame) -> float | None:
    """Chance that a customer who bought again has a higher probability than one who did not."""
    known = scored.where(F.col("bought_again").isNotNull()).select(
        "probability", F.col("bought_again").cast("double").alias("label")
    )
    if known.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(known)


def _scored(bought: DataFrame, as_of: datetime) -> DataFrame:
    start = as_of - HORIZON
    examples = stored(with_outcome(purchase_history(bought, start), bought, start, as_of), "propensity-examples")
    share, outcomes = examples.agg(
        F.avg(F.col("bought_again").cast("double")), F.count_distinct("bought_again")
    ).first()
    customers = purchase_history(bought, as_of).withColumn("as_of", F.lit(as_of))
    if outcomes < 2:
        return customers.withColumn("probability", F.lit(0.5 if share is None else share))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learned = assembler.transform(examples).select("features", F.col("bought_again").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001, probabilityCol="chances").fit(learned)
    scored = model.transform(assembler.transform(customers))
    return scored.select("as_of", "customer_id", vector_to_array("chances")[1].alias("probability"))
