"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.tables import read_corpus, saved
from tendero.operators.components import connected_components

SIMILAR = 0.9
# Share of linked pairs, at the least similarity, that some table brings together.
RECALL = 0.99
# Vectors in a bucket of unrelated ones, on average.
BUCKET_ROWS = 32
# Vectors compared with each other at once; a larger bucket is cut into tiles.
TILE_ROWS = 512
BATCH_ROWS = 4096


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector of the corpus: ``(vec_id, n_links, component_id, kept)``."""
    return near_vectors(read_corpus(spark, data_dir, "embeddings"))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``(vec_id, embedding)``.

    ``n_links`` counts the other vectors found with a cosine of at least 0.9, in
    double precision; ``component_id`` is the smallest ``vec_id`` reachable by
    links; ``kept`` marks the one vector of each group that has it. Vectors that
    are null, zero, or hold null or non-finite numbers link with nothing, and
    vectors of different lengths do not link.

    Equal vectors are compared once. Tables of sign bits bring similar vectors
    together; their number follows from the size of the input, so that buckets stay
    small and the expected recall stays at 0.99. A pair counts in the first table
    it meets in. Crowded buckets are cut into tiles that are compared in pairs.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    sound = F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(sound, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))).alias("same"),
        F.when(sound, values).alias("vector"),
    )
    classes = saved(
        rows.where("same is not null and vec_id is not null")
        .groupBy("same")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    found = saved(_links(classes), "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "other"))
    placed = classes.select("same", "id", "copies").join(totals, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component_id", "id", "vec_id")
    return (
        rows.select("vec_id", "same")
        .join(placed, "same", "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNull(), 0)
            .otherwise(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)))
            .cast("long")
            .alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
        )
    )


def table_plan(count: int) -> tuple[int, int]:
    """Sign bits per table and number of tables for so many vectors."""
    bits = min(max(4, ceil(log2(max(count, 1) / BUCKET_ROWS))), 62)
    together = (1 - acos(SIMILAR) / pi) ** bits
    return bits, ceil(log(1 - RECALL) / log(1 - together))


def _links(classes: DataFrame) -> DataFrame:
    """``(id, other, links)``: rows to add up; ``other`` ties the id to its group."""
    bits, tables = table_plan(classes.count())

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                planes = np.random.default_rng(size).standard_normal((size, tables * bits))
                signs = np.stack(same["vector"].to_numpy()) @ planes > 0
                codes = signs.reshape(len(same), tables, bits) @ (1 << np.arange(bits))
                yield pd.DataFrame({"id": same["id"], "copies": same["copies"], "vector": same["vector"], "codes": list(codes)})

    signed = classes.select("id", "copies", "vector").mapInPandas(
        sign, "id long, copies long, vector array<double>, codes array<long>"
    )
    signed = saved(signed, "signed-vectors")
    bucket = F.struct(F.size("vector").alias("size"), F.col("turn"), F.col("code"))
    places = signed.select("id", "vector", F.posexplode("codes").alias("turn", "code")).select("id", bucket.alias("bucket"))
    tiles = F.ceil(F.count("*") / TILE_ROWS).cast("int")
    crowded = places.groupBy("bucket").agg(F.count("*").alias("rows"), tiles.alias("tiles")).where("rows > 1")
    # A tile meets itself and every other tile of its bucket once.
    tiled = (
        places.join(crowded.select("bucket", "tiles"), "bucket")
        .withColumn("tile", F.expr("cast(pmod(xxhash64(id), tiles) as int)"))
        .withColumn("with", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select(
            "id",
            F.col("bucket.turn").alias("turn"),
            F.xxhash64("bucket", F.least("tile", "with"), F.greatest("tile", "with")).alias("meeting"),
            "tile",
            (F.col("tile") == F.col("with")).alias("own"),
        )
    )
    tiled = saved(tiled, "vector-tiles")
    batches = F.expr(f"pmod(meeting, {tiled.count() // BATCH_ROWS + 1})")
    return tiled.join(signed, "id").groupBy(batches).applyInPandas(_compare, "id long, other long, links long")


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each meeting of two tiles, or of one with itself."""
    out = [np.empty((0, 3), np.int64)]
    for _, same in rows.groupby("meeting", sort=False):
        vectors = np.stack(same["vector"].to_numpy())
        vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        near = vectors @ vectors.T >= SIMILAR
        np.fill_diagonal(near, False)
        if not same["own"].iloc[0]:
            tile = same["tile"].to_numpy()
            near &= tile[:, None] != tile[None, :]
        left, right = np.nonzero(near)
        if not len(left):
            continue
        ids, copies = same["id"].to_numpy(), same["copies"].to_numpy()
        codes, turn = np.stack(same["codes"].to_numpy()), same["turn"].iloc[0]
        links = np.zeros(len(ids), np.int64)
        for part in np.array_split(np.arange(len(left)), len(left) // 100_000 + 1):
            first = (codes[left[part], :turn] != codes[right[part], :turn]).all(axis=1)
            np.add.at(links, left[part], np.where(first, copies[right[part]], 0))
        # The smallest id reachable within the meeting.
        group, last = ids.copy(), None
        while last is None or (group != last).any():
            last = group.copy()
            np.minimum.at(group, left, last[right])
        out.append(np.stack([ids, group, links], axis=1))
    return pd.DataFrame(np.concatenate(out), columns=["id", "other", "links"])
