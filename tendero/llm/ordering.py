"""Global order of a table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.tables import saved

# A place holds the number of its part of the table above these bits, and the row in it below.
PART_BITS = 33


def in_order(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows, stored, with ``place``: a number that grows in the order of ``keys``.

    Rows are dealt to tasks by ranges of the keys and sorted there. Places of
    neighbours differ by one within a task's range; between ranges they jump.
    """
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return saved(ranged.withColumn("place", F.monotonically_increasing_id()), "in-order")


def ranked(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows with ``rank``, gapless from 1 in the order of ``keys``."""
    part = F.shiftright("place", PART_BITS).alias("part")
    placed = in_order(rows, *keys).select("*", part)
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    starts = sizes.select("part", F.expr("sum(size) over (order by part) - size").alias("start"))
    row = F.col("place").bitwiseAND((1 << PART_BITS) - 1)
    return placed.join(starts, "part").withColumn("rank", F.col("start") + row + 1).drop("part", "start", "place")
