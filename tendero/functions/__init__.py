"""Column expressions shared by the operators."""

from tendero.functions.scalars import (
    PERSONA_NAMES,
    PERSONA_STRATEGIES,
    exact_at_least,
    itemset_text,
    min_count_for_share,
    persona_strategy,
    round_half_even,
    rule_label,
    segment_label,
    sum_or_zero,
)
from tendero.functions.text import match_key, review_terms, review_tokens

__all__ = [
    "PERSONA_NAMES",
    "PERSONA_STRATEGIES",
    "exact_at_least",
    "itemset_text",
    "match_key",
    "min_count_for_share",
    "persona_strategy",
    "review_terms",
    "review_tokens",
    "round_half_even",
    "rule_label",
    "segment_label",
    "sum_or_zero",
]
