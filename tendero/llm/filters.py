"""Joins that drop most rows without a partner before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places of a filter: 4 MB. Beyond some millions of keys it lets more and more rows pass.
MOST_PLACES = 1 << 25


def join_few(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Inner join of many ``rows`` with the distinct values in ``keys`` of one long column.

    Worth it where few rows have a partner and rows are wide. The join itself
    decides, so the result never depends on the filter before it.
    """
    return likely_in(rows, keys, column).join(keys, column)


def likely_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All ``rows`` with a partner in ``keys``, and a few without one.

    A bitmap of the hashed keys, of bounded size, is broadcast as a table of
    64-bit words and filters the scan.
    """
    places = min(MOST_PLACES, 1 << max(10, (16 * keys.count()).bit_length()))

    def place(side: DataFrame) -> F.Column:
        return F.pmod(F.xxhash64(side[column]), F.lit(places))

    def bit(side: DataFrame) -> F.Column:
        # 1 << n with n taken modulo 64, so the place needs no division.
        return F.call_function("shiftleft", F.lit(1).cast("long"), place(side).cast("int"))

    words = keys.groupBy(F.shiftright(place(keys), 6).alias("word")).agg(F.bit_or(bit(keys)).alias("bits"))
    marked = (F.shiftright(place(rows), 6) == words["word"]) & (words["bits"].bitwiseAND(bit(rows)) != 0)
    return rows.join(F.broadcast(words), marked, "left_semi")
