"""Which customer numbers and e-mail addresses belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import match_key
from tendero.operators.components import connected_components
from tendero.sources.sinks import stored


def identity_map(order_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(kind, member, person_id)`` for every customer number and every e-mail address of both tables.

    A row with both links them, and all that is linked, directly or not, is one
    person, known by its smallest customer number; an address without one has no
    person. Addresses are compared lower-cased and without outer white space; an
    empty one counts as missing.
    """
    email = F.nullif(match_key(F.col("email")), F.lit(""))
    seen = stored(
        order_lines.select("customer_id", email.alias("email"))
        .unionAll(accounts.select("customer_id", email.alias("email")))
        .distinct(),
        "customer-emails",
    )
    # Each customer of an address is tied to the smallest one: a graph of customers alone, one link a row.
    holders = seen.where("email is not null").groupBy("email").agg(F.min("customer_id").alias("holder"))
    shared = seen.join(holders, "email").select("customer_id", "holder")
    people = connected_components(shared).withColumnsRenamed({"id": "customer", "component_id": "person"})
    customers = seen.where("customer_id is not null").select("customer_id").distinct()
    known = stored(
        customers.join(people, F.col("customer_id") == F.col("customer"), "left").select(
            "customer_id", F.coalesce("person", "customer_id").alias("person_id")
        ),
        "people",
    )
    addresses = holders.join(known, F.col("holder") == F.col("customer_id"), "left")
    return known.select(
        F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("member"), "person_id"
    ).unionAll(addresses.select(F.lit("email").alias("kind"), F.col("email").alias("member"), "person_id"))
