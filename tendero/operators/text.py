"""Review text: preparation, term counts, vocabulary and TF-IDF weights.

Reviews are tokenised where they are read, so no shuffle carries a text: counting
shuffles terms, and weighting only the terms of the vocabulary. The vocabulary is
capped by ``max_features``, which bounds the broadcast side of the TF-IDF join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import review_terms, review_tokens

MAX_FEATURES = 500
# Reviews whose terms are counted in one task, which bounds its memory however many reviews there are.
TASK_REVIEWS = 20_000


class TooFewClassesError(ValueError):
    """Raised when fewer than two sentiment classes are available for training."""


def prepared_reviews(reviews: DataFrame) -> DataFrame:
    """``review_id``, ``text`` (null text becomes '') and ``label`` (sentiment as stored)."""
    return reviews.select(
        "review_id",
        F.coalesce(F.col("review_text"), F.lit("")).alias("text"),
        F.col("sentiment").alias("label"),
    )


def require_two_labels(reviews: DataFrame) -> None:
    """Stop with a clear error when fewer than two distinct non-null sentiment values exist."""
    found = reviews.where(F.col("sentiment").isNotNull()).select("sentiment").distinct().limit(2).count()
    if found < 2:
        raise TooFewClassesError(
            f"sentiment needs at least two distinct labels to train a classifier; found {found}"
        )


def tokenised(reviews: DataFrame) -> DataFrame:
    """``(review_id, tokens)``; a table stored in few pieces is first spread over all cores."""
    cores = reviews.sparkSession.sparkContext.defaultParallelism
    texts = reviews.select("review_id", "review_text")
    if texts.rdd.getNumPartitions() < cores:
        texts = texts.repartition(cores)
    return texts.select("review_id", review_tokens(F.col("review_text")).alias("tokens"))


def review_term_counts(
    reviews: DataFrame, vocabulary: DataFrame | None = None, n_reviews: int | None = None
) -> DataFrame:
    """Count of every unigram and bigram term in each review (reviews without tokens give no rows)."""
    tokens = reviews.select("review_id", review_tokens(F.col("review_text")).alias("tokens"))
    return term_counts(tokens, vocabulary, n_reviews)


def term_counts(tokens: DataFrame, vocabulary: DataFrame | None = None, n_reviews: int | None = None) -> DataFrame:
    """``(review_id, term, count)`` from the tokens of each review.

    Only terms are shuffled, never texts. With a ``vocabulary``, which is small by
    its cap, only its terms are. With the number of reviews, terms are dealt by review
    to tasks of bounded size, and what follows per review needs no further shuffle.
    """
    terms = tokens.select("review_id", F.explode(review_terms(F.col("tokens"))).alias("term"))
    if vocabulary is not None:
        terms = terms.join(F.broadcast(vocabulary.select("term")), "term")
    if n_reviews is not None:
        terms = terms.repartition(n_reviews // TASK_REVIEWS + 1, "review_id")
    return terms.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("count"))


def tfidf_vocabulary(term_counts: DataFrame, n_reviews: int, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms with the highest total count (ties by term), with df and idf.

    ``idf = ln((1 + n) / (1 + doc_freq)) + 1`` where n counts every review,
    including reviews without text.
    """
    stats = term_counts.groupBy("term").agg(
        F.sum("count").cast("bigint").alias("total_count"), F.count(F.lit(1)).alias("doc_freq")
    )
    return most_frequent(stats, n_reviews, max_features)


def token_vocabulary(tokens: DataFrame, n_reviews: int, max_features: int = MAX_FEATURES) -> DataFrame:
    """The same vocabulary straight from the tokens of each review.

    In a review's sorted terms, the first of equal ones marks the review for the
    document frequency. Terms are thus counted before they are shuffled, not once
    for every review.
    """
    ordered = F.sort_array(review_terms(F.col("tokens")))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("terms"))
    marked = F.arrays_zip("terms", F.slice(before, 1, F.size("terms")).alias("before"))
    terms = tokens.select(ordered.alias("terms")).select(F.explode(marked).alias("t"))
    first = ~F.col("t.terms").eqNullSafe(F.col("t.before"))
    stats = terms.groupBy(F.col("t.terms").alias("term")).agg(
        F.count(F.lit(1)).alias("total_count"), F.count_if(first).alias("doc_freq")
    )
    return most_frequent(stats, n_reviews, max_features)


def most_frequent(stats: DataFrame, n_reviews: int, max_features: int) -> DataFrame:
    """The ``max_features`` terms with the highest ``total_count``, ties by term, with their idf."""
    top = stats.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(max_features)
    idf = F.log((F.lit(1.0) + F.lit(float(n_reviews))) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return top.select("term", "total_count", "doc_freq", idf.alias("idf"))


def tfidf_weights(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """L2-normalised ``count * idf`` of each vocabulary term in each review.

    The vocabulary has at most ``max_features`` rows, so it is broadcast.
    """
    raw = term_counts.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        "review_id", "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("review_id")))
    return raw.select("review_id", "term", (F.col("raw") / norm).alias("weight"))
