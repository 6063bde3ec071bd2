"""Tokenising review text into unigram and bigram terms with built-in expressions.

Tokens are the maximal runs of Unicode letters, Unicode digits and underscore
that are at least two characters long, taken from the lower-cased text. Shorter
runs, punctuation, emoji and line breaks are dropped. Bigrams join consecutive
tokens with one space, so they span punctuation and dropped one-letter words.
There is no accent folding, stop-word removal or stemming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-regex character class for a token: letters, numbers and underscore, at
# least two of them. Python's ``\w\w+`` cannot be used on the JVM, where ``\w``
# is ASCII-only and would split words such as "llegó".
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def review_tokens(text: Column) -> Column:
    """Array of tokens of the text, in order; null text gives an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)


def review_terms(tokens: Column) -> Column:
    """Unigrams followed by bigrams of a token array (with repeats, for counting)."""
    n = F.size(tokens)
    bigrams = F.zip_with(
        F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, F.concat(tokens, bigrams)).otherwise(tokens)


def match_key(text: Column) -> Column:
    """A text as it is compared with reference spellings: lower case, no white space at either end."""
    return F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+$", "")
