"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.session import fresh_work_path
from tendero.sources.sinks import remove_work


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(id, component_id)``, the smallest id reachable.

    ``links`` has two id columns of one type, in any order and with repeats.
    Nodes without a link to another node are absent from the result; links with
    a null end count for nothing.

    Alternates the large-star and small-star steps until the links no longer
    change, which takes a number of rounds logarithmic in the longest path. Each
    step is a minimum per node (aggregated before the shuffle) and a join, so no
    task ever holds a component, and a hub's links can be split over tasks. Only the
    last round's links stay in the shared work folder.
    """
    a, b = links.columns
    spark = links.sparkSession
    rounds, path, mark = _pairs(links.where(F.col(a) != F.col(b)), F.col(a), F.col(b)), None, None
    while True:
        last_path, last_mark = path, mark
        path = fresh_work_path(spark, "links")
        rounds.write.parquet(path)
        found = spark.read.schema(rounds.schema).parquet(path)
        if last_path:
            remove_work(spark, last_path)
        mark = _mark(found)
        if mark == last_mark or not mark[0]:
            break
        rounds = _small_star(_large_star(found))
    roots = found.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
    return found.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(roots)


def _pairs(df: DataFrame, x: F.Column, y: F.Column) -> DataFrame:
    return df.select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct()


def _mark(links: DataFrame) -> tuple:
    """Row count and order-free checksum, equal for equal sets of links."""
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("smallest"))
    tied = both.join(smallest, "node").where("other > node")
    return _pairs(tied, F.col("other"), F.least("node", "smallest"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    tied = links.join(smallest, "high").where("low > smallest").select("low", "smallest")
    return _pairs(tied.unionAll(smallest.select("high", "smallest")), F.col("low"), F.col("smallest"))
