"""Order lines in the spelling of the reference tables, and what matches none of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import match_key


def conform_order_lines(order_lines: DataFrame, products: DataFrame, districts: DataFrame) -> DataFrame:
    """Every order line with its place, product and category as the reference tables spell them.

    Texts are compared lower-cased and without outer white space. A product is found
    by its id, else by its name; of several districts or products that match, the
    first name or the smallest id counts. ``place_known`` and ``product_known`` say
    whether a match was found; without one the stored values stay. All other
    columns, nulls and repeated rows stay as they are.
    """
    place_key, name_key = match_key(F.col("l.place")), match_key(F.col("l.product_name"))
    places = districts.groupBy(match_key(F.col("place")).alias("key")).agg(F.min("place").alias("place"))
    found = F.struct("product_id", "product_name", "category")
    by_id = products.groupBy(F.col("product_id").alias("id")).agg(F.min(found).alias("found"))
    by_name = products.groupBy(match_key(F.col("product_name")).alias("key")).agg(F.min(found).alias("found"))
    joined = (
        order_lines.alias("l")
        .join(places.alias("d"), place_key == F.col("d.key"), "left")
        .join(by_id.alias("i"), F.col("l.product_id") == F.col("i.id"), "left")
        .join(by_name.alias("n"), F.isnull("i.id") & (name_key == F.col("n.key")), "left")
    )
    product = F.coalesce("i.found", "n.found")
    conformed = {"place": F.coalesce("d.place", "l.place")} | {
        name: F.when(product.isNotNull(), product[name]).otherwise(F.col(f"l.{name}"))
        for name in ("product_id", "product_name", "category")
    }
    return joined.select(
        *[conformed.get(name, F.col(f"l.`{name}`")).alias(name) for name in order_lines.columns],
        F.col("d.key").isNotNull().alias("place_known"),
        product.isNotNull().alias("product_known"),
    )


def unmatched_values(conformed: DataFrame) -> DataFrame:
    """``(kind, product_id, name, lines)``: each place and product without a match, and its lines."""
    lines = F.count("*").alias("lines")
    no_id = F.lit(None).cast("long").alias("product_id")
    places = conformed.where("not place_known").groupBy(F.col("place").alias("name")).agg(lines)
    products = conformed.where("not product_known").groupBy("product_id", F.col("product_name").alias("name")).agg(lines)
    return places.select(F.lit("place").alias("kind"), no_id, "name", "lines").unionAll(
        products.select(F.lit("product").alias("kind"), "product_id", "name", "lines")
    )
