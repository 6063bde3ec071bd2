"""Scalar column expressions: rounding, labels and exact threshold tests.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: ColumnOrName, decimals: int) -> Column:
    """``rint(x * 10^d) / 10^d``: exact halves of the scaled value go to the even neighbour.

    Spark's ``round`` and ``bround`` work on the decimal expansion of the double
    (1.015 becomes 1.02), while reports here round the scaled binary value, as
    NumPy does (1.015 becomes 1.01).
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum of the non-null values, 0.0 when there are none."""
    return F.coalesce(F.sum(_col(c)).cast("double"), F.lit(0.0))


def segment_label(cluster: ColumnOrName) -> Column:
    """``Segmento 1`` for cluster 0, ``Segmento 2`` for cluster 1, and so on."""
    return F.concat(F.lit("Segmento "), (_col(cluster) + F.lit(1)).cast("string"))


def itemset_text(items: ColumnOrName) -> Column:
    """Item names sorted by code point and joined with ', '."""
    return F.array_join(F.array_sort(_col(items)), ", ")


def rule_label(antecedents: ColumnOrName, consequents: ColumnOrName) -> Column:
    """First 20 characters of the antecedent text, an arrow, first 15 of the consequent text."""
    return F.concat(
        F.substring(_col(antecedents), 1, 20),
        F.lit("→"),
        F.substring(_col(consequents), 1, 15),
    )


# Persona names given to customer segments, from most to least valuable.
PERSONA_NAMES = ("Cliente VIP", "Cliente Potencial", "Cliente Ocasional")

# Recommended marketing action for each persona.
PERSONA_STRATEGIES = {
    "Cliente VIP": (
        "Loyalty programme: member tiers with exclusive perks and priority service "
        "to keep the best customers buying."
    ),
    "Cliente Potencial": (
        "Activation campaign: an incentive on the next order, such as a coupon or a "
        "bundle built from what they already buy."
    ),
    "Cliente Ocasional": (
        "Re-engagement campaign: a limited-time offer that reminds lapsed buyers of "
        "the products they ordered before."
    ),
}


def persona_strategy(persona: ColumnOrName) -> Column:
    """Recommended action for a persona name; null for unknown names."""
    p = _col(persona)
    expr = None
    for name, text in PERSONA_STRATEGIES.items():
        expr = F.when(p == name, F.lit(text)) if expr is None else expr.when(p == name, F.lit(text))
    return expr


def min_count_for_share(share: float, total: int) -> int:
    """Smallest integer count ``c`` with ``c / total >= share``, computed without rounding error.

    The share is read from its decimal text, so 0.035 means exactly 35/1000.
    """
    frac = Fraction(str(share))
    return max(0, math.ceil(frac * total))


def exact_at_least(numerator: ColumnOrName, denominator: ColumnOrName, bound: float) -> Column:
    """``numerator / denominator >= bound`` on integer columns, compared as exact ratios.

    Both sides are multiplied out in ``decimal(38, 0)`` so that products of
    large counts neither overflow nor lose precision.
    """
    frac = Fraction(str(bound))
    dec = "decimal(38,0)"
    num = _col(numerator).cast(dec) * F.lit(frac.denominator).cast(dec)
    den = _col(denominator).cast(dec) * F.lit(frac.numerator).cast(dec)
    return num >= den
