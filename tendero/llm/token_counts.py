"""Token counts of texts, encoded once per distinct text and kept in a digest cache."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.tables import read_corpus
from tendero.session import fresh_work_path

TOKEN_LIMIT = 4096
CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None, cache: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    ``model_file`` is a sentencepiece model, by default ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names. ``cache`` is a folder on shared storage
    that keeps counts between runs; without one the run starts an empty cache.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # Measured before the lookup, so that the lookup shuffles digests and not texts.
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_corpus(spark, data_dir).select("doc_id", "text", n_bytes.alias("n_bytes"))
    counted = count_tokens(docs, model_file, cache or fresh_work_path(spark, "token-cache"))
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def count_tokens(docs: DataFrame, model_file: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of the whole text, without added ones.

    Counts are looked up in the Parquet table ``cache`` by a digest of the text
    and one of the tokenizer file. Texts not found there are encoded, each
    distinct one once, and appended. A null text counts as an empty one, the only
    normalisation that leaves every count as the tokenizer gives it.
    """
    model = Path(model_file).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    texts = docs.select(digest.alias("digest"), F.coalesce("text", F.lit("")).alias("text"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = _stored(spark, cache, version).select("digest")
    # Copies are merged before the shuffle, so a text of very many rows stays small.
    misses = texts.groupBy("digest").agg(F.first("text").alias("text")).join(known, "digest", "left_anti")
    encoder = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=encoder.value)
        for batch in batches:
            counts = [len(pieces.encode(text)) for text in batch["text"]]
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": version, "n_tokens": counts})

    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = _stored(spark, cache, version)
    return docs.withColumn("digest_", digest).join(counts.withColumnRenamed("digest", "digest_"), "digest_").drop("digest_")


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """One count per text; runs at the same time may have stored a text twice."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
