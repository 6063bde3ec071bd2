"""Customer accounts: the current row of each account, and the row in force at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import sum_or_zero

ACCOUNT_COLUMNS = ("customer_id", "email", "place", "signup_at", "birth_year", "marketing_opt_in", "updated_at")


def latest_accounts(log: DataFrame) -> DataFrame:
    """One row per account: its latest version (greatest ``updated_at``) and the number of versions.

    ``max`` over a struct led by ``updated_at`` picks the latest version in the
    map-side partial aggregate, so an account with very many versions never
    gathers them in one place; rows equal in account and ``updated_at`` are
    copies, so whichever copy wins is the same row. The result does not depend
    on row order and applying the same log again changes nothing.
    """
    rest = [c for c in ACCOUNT_COLUMNS if c not in ("customer_id", "updated_at")]
    latest = F.max(F.struct("updated_at", *rest))
    return (
        log.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(latest.alias("_v"), F.count_distinct("updated_at").alias("versions"))
        .select("customer_id", *[F.col(f"_v.{c}").alias(c) for c in rest], F.col("_v.updated_at").alias("updated_at"), "versions")
    )


def merge_account_log(versions: DataFrame | None, log: DataFrame) -> DataFrame:
    """Upsert a batch of log rows into the stored version history (distinct account versions).

    The history keeps one row per (account, ``updated_at``); replaying rows
    that were already applied leaves it unchanged. ``latest_accounts`` of the
    history is the current customer table.
    """
    incoming = log.select(*ACCOUNT_COLUMNS)
    merged = incoming if versions is None else versions.select(*ACCOUNT_COLUMNS).unionByName(incoming)
    return merged.dropDuplicates(["customer_id", "updated_at"])


def orders_with_account(order_lines: DataFrame, log: DataFrame) -> DataFrame:
    """Each customer's orders with the account version in force when they were placed.

    One row per ``(order_id, customer_id)``, guest lines left out, with the earliest
    ``order_date`` and the sum of ``total_amount``. The version is the latest one
    written at or before that date; its columns are null where there is none.

    Every version holds from its own ``updated_at`` to the next one's, so an order
    meets at most one. The join's key is the customer alone, which lets Spark split
    the orders of a very large customer over many tasks.
    """
    orders = (
        order_lines.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.min("order_date").alias("order_date"), sum_or_zero("total_amount").alias("order_total"))
    )
    versions = (
        log.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
        .dropDuplicates(["customer_id", "updated_at"])
        .select(
            F.col("customer_id").alias("account"),
            F.col("updated_at").alias("account_updated_at"),
            F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("updated_at")).alias("replaced_at"),
            F.col("place").alias("home_place"),
            "email",
            "marketing_opt_in",
        )
    )
    in_force = (F.col("account_updated_at") <= F.col("order_date")) & (
        F.isnull("replaced_at") | (F.col("order_date") < F.col("replaced_at"))
    )
    return orders.join(versions, (F.col("customer_id") == F.col("account")) & in_force, "left").drop(
        "account", "replaced_at"
    )
