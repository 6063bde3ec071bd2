"""Dealing a corpus into shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.packing import best_fit
from tendero.llm.tables import read_corpus, saved

SHARDS = 40
# Bytes that a document takes besides its text.
OVERHEAD = 16
# A shard is filled from units of at most this part of it.
UNITS_PER_SHARD = 500
# Groups packed into units together, and rows numbered together, on average.
BATCH_ROWS = 50_000


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it of every document of the corpus, for 40 shards.

    ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``. ``law`` is
    always ``bytes``: shards have nearly equal sizes, so adding a shard deals all
    documents anew and ``grown_shard`` is null.
    """
    docs = with_text_keys(read_corpus(spark, data_dir)).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "text_key"
    )
    dealt = number_rows(saved(deal(saved(docs, "texts-to-deal"), SHARDS), "dealt"), "doc_id")
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their ``shard``, from 0; equal texts share a shard.

    A null text counts as an empty one. A column of ``docs`` named ``shard`` is
    replaced. An empty table gives an empty result.
    """
    held = docs.select(F.struct(*docs.columns).alias("row"), "text")
    dealt = deal(with_text_keys(held).select("row", "size", "text_key"), shards)
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() != "shard"]
    return dealt.select(*kept, "shard")


def with_text_keys(docs: DataFrame) -> DataFrame:
    """Add ``size`` in bytes and ``text_key``, a 128-bit hash that equal texts share."""
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    size = (F.octet_length(text) + OVERHEAD).cast("long")
    return docs.withColumns({"size": size, "text_key": key})


def deal(rows: DataFrame, shards: int) -> DataFrame:
    """Add the ``shard`` of each row by best-fit-decreasing packing of its text's group.

    A group is all rows of one ``text_key`` and is never divided. Groups small
    against a shard are first packed, in parallel, into units of a bounded size;
    then the units and the large groups, whose number is bounded by the number of
    shards, are packed into the shards. A group larger than a fair share has a
    shard of its own.
    """
    groups = saved(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), "text-groups")
    total, count = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    unit = total // (shards * UNITS_PER_SHARD) + 1
    batches = min(count // BATCH_ROWS + 1, shards * UNITS_PER_SHARD)

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        numbers = best_fit(batch["bytes"].to_numpy(), unit)
        return pd.DataFrame(
            {"a": batch["a"], "b": batch["b"], "bytes": batch["bytes"], "batch": batch["batch"], "number": numbers}
        )

    flat = groups.select("text_key.a", "text_key.b", "bytes")
    small = (
        flat.where(F.col("bytes") < unit)
        .withColumn("batch", F.expr(f"pmod(a, {batches})"))
        .groupBy("batch")
        .applyInPandas(pack, "a long, b long, bytes long, batch long, number long")
    )
    # A large group is a unit by itself, numbered by its own key.
    large = flat.where(F.col("bytes") >= unit).select("a", "b", "bytes", F.col("a").alias("batch"), F.col("b").alias("number"))
    placed = saved(
        small.withColumn("large", F.lit(False)).unionByName(large.withColumn("large", F.lit(True))), "units"
    )
    unit_key = ["large", "batch", "number"]
    units = placed.groupBy(unit_key).agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), *unit_key).toPandas()
    units["shard"] = _into_shards(units["bytes"], shards)
    kinds = "large boolean, batch long, number long, shard int"
    chosen = rows.sparkSession.createDataFrame(units[[*unit_key, "shard"]], kinds)
    keyed = placed.join(chosen, unit_key).select(F.struct("a", "b").alias("text_key"), "shard")
    return rows.join(keyed, "text_key").drop("text_key")


def _into_shards(sizes: pd.Series, shards: int) -> list[int]:
    """Shard of each unit, given in descending order of size."""
    alone, left = 0, int(sizes.sum())
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > left:
        left -= int(sizes[alone])
        alone += 1
    bins = shards - alone
    rest = best_fit(sizes[alone:].to_numpy(), -(-left // bins), bins) + alone
    return [*range(alone), *rest.tolist()]


def number_rows(dealt: DataFrame, order: str) -> DataFrame:
    """Add ``slot``: the row's place in its shard, gapless from 0.

    Rows are numbered within hashed parts of a shard, and each part starts where
    the ones before it end, so no task sorts a whole shard.
    """
    parts = dealt.count() // (SHARDS * BATCH_ROWS) + 8
    rows = dealt.withColumn("part", F.expr(f"pmod(xxhash64({order}), {parts})"))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = F.expr("sum(rows) over (partition by shard order by part) - rows")
    starts = counts.select("shard", "part", before.alias("start"))
    place = F.expr(f"row_number() over (partition by shard, part order by {order})")
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "part"])
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("part", "place", "start")
    )
