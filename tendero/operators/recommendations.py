"""Product recommendations from what customers with similar purchases bought."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.sources.sinks import stored

TOP_PRODUCTS = 10
# Owned products scored in one task.
TASK_ROWS = 200_000
# Numbers in one matrix of similarities or scores.
CELLS = 2_000_000


def owned_products(order_lines: DataFrame) -> DataFrame:
    """``(customer_id, product_id)`` where the bought units exceed the returned ones."""
    return (
        order_lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .where("units > 0")
        .select("customer_id", "product_id")
    )


def product_similarity(owned: DataFrame) -> DataFrame:
    """``(product_id, other_id, similarity)`` for every two products with a common owner, both ways round.

    Similarity is the cosine of the products' owner sets. Pairs are counted
    before they are shuffled, and a customer gives at most as many as the
    catalogue has pairs.
    """
    owners = owned.groupBy("product_id").agg(F.count("*").alias("owners"))
    baskets = owned.groupBy("customer_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    pairs = (
        baskets.select("products", F.posexplode("products").alias("at", "low"))
        .select("low", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("common"))
    )
    lows, highs = (owners.select(F.col("product_id").alias(c), F.col("owners").alias(f"{c}_owners")) for c in ("low", "high"))
    cosine = F.col("common") / F.sqrt(F.col("low_owners").cast("double") * F.col("high_owners"))
    found = stored(pairs.join(lows, "low").join(highs, "high").select("low", "high", cosine.alias("similarity")), "similarity")
    names = ["product_id", "other_id", "similarity"]
    return found.toDF(*names).unionAll(found.select("high", "low", "similarity").toDF(*names))


def recommend_products(order_lines: DataFrame, products: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """``(customer_id, rank, product_id, score)``: up to ``n`` products each customer does not own yet.

    A candidate's score is the sum of its similarities to all products the customer
    owns. Only active catalogue products are candidates; scores are compared at six
    decimals, ties go to the smaller ``product_id``.
    """
    owned = stored(owned_products(order_lines), "owned-products")
    active = products.where("active").select(F.col("product_id").alias("other_id")).distinct()
    similar = stored(product_similarity(owned).join(active, "other_id"), "similar-products")
    # Groups of customers meet blocks of the catalogue, so that no task holds more than a part of either.
    groups = owned.count() // TASK_ROWS + 1
    blocks = similar.select("product_id").distinct().count() ** 2 // CELLS + 1
    group, block = F.expr(f"pmod(xxhash64(customer_id), {groups})"), F.expr(f"pmod(xxhash64(other_id), {blocks})")
    every_group, every_block = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (groups, blocks))
    asking = owned.select("*", group.alias("group"), every_block.alias("block")).groupBy("group", "block")
    asked = similar.select("*", every_group.alias("group"), block.alias("block")).groupBy("group", "block")
    types = dict(owned.dtypes)
    candidates = (
        asking.cogroup(asked)
        .applyInPandas(
            lambda left, right: _best_scores(left, right, n),
            f"customer_id {types['customer_id']}, product_id {types['product_id']}, score double",
        )
        .withColumn("score", F.round("score", 6))
        .where("score > 0")
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("customer_id", "rank", "product_id", "score")
    )


def _best_scores(owned: pd.DataFrame, similar: pd.DataFrame, n: int) -> pd.DataFrame:
    """Scores of the products that each customer lacks: the ``n`` highest and all that may tie with them."""
    customers, buyers = np.unique(owned["customer_id"], return_inverse=True)
    held, items = np.unique(owned["product_id"], return_inverse=True)
    others, columns = np.unique(similar["other_id"], return_inverse=True)
    found = [owned[["customer_id", "product_id"]].iloc[:0].assign(score=0.0)]
    if len(customers) and len(others):
        rows = pd.Index(held).get_indexer(similar["product_id"])
        similarity = np.zeros((len(held), len(others)))
        similarity[rows[rows >= 0], columns[rows >= 0]] = similar["similarity"].to_numpy()[rows >= 0]
        place = pd.Index(others).get_indexer(held)
        order = np.argsort(buyers, kind="stable")
        buyers, items = buyers[order], items[order]
        step = max(1, CELLS // max(len(held), len(others)))
        for start in range(0, len(customers), step):
            part = slice(*np.searchsorted(buyers, [start, start + step]))
            at, has = buyers[part] - start, items[part]
            baskets = np.zeros((min(step, len(customers) - start), len(held)))
            baskets[at, has] = 1
            scores = baskets @ similarity
            candidate = place[has] >= 0
            scores[at[candidate], place[has][candidate]] = 0
            # Scores are compared at six decimals, so those a little below the last one may equal it.
            last = np.partition(scores, -n, axis=1)[:, -n, None] if n < len(others) else 0
            who, what = np.nonzero((scores > 0) & (scores >= last - 2e-6))
            best = {"customer_id": customers[start + who], "product_id": others[what], "score": scores[who, what]}
            found.append(pd.DataFrame(best))
    return pd.concat(found[1:] or found)
