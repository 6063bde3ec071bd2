"""From raw documents to training shards: five stages over one corpus.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage
before it kept, and returns a DataFrame with the columns of ``documents``; the
last one adds the ``shard``. ``sf_dir`` is the folder of the side tables
(``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.llm.decontamination import remove_passages
from tendero.llm.jaccard import keep_one_of_each_family
from tendero.llm.mixing import mix_documents
from tendero.llm.quality import keep_good_documents
from tendero.llm.sharding import shard_documents
from tendero.llm.tables import read_corpus, saved


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each family of near duplicates."""
    return keep_one_of_each_family(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_passages(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_documents(docs, read_corpus(spark, sf_dir, "labels"))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and reread."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
