"""Cross-validation of the sentiment classifier.

Every labelled review belongs to one of five folds and is judged by a model fitted
on the other four. A model is made of sums of term weights, so the weights are
summed once per fold; the models of all folds, vocabulary sizes and smoothing values
come from those sums without another pass over the reviews. What a model knows of a
class beforehand is kept as the weight of a term that every review has once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.operators import sentiment as st
from tendero.operators import text as tx
from tendero.sources.sinks import stored

FOLDS = 5
MAX_TERMS = (100, 500, 2000)
ALPHAS = (0.1, 1.0, 2.0)
# Stands for the class itself among the terms; no token is empty.
PRIOR = ""


def labelled_folds(reviews: DataFrame, class_rows: dict[str, int], seed: int = st.SEED) -> DataFrame:
    """``(review_id, sentiment, fold)`` of the reviews labelled with one of the classes.

    Within a class, reviews are numbered in the order of the digests that also
    split training from test rows, and dealt to the folds in turn. Rows are sorted
    within buckets of leading digest digits, so no task sorts a whole class.
    """
    digits = len(f"{max(class_rows.values(), default=0) // st.SPLIT_BUCKET_ROWS:x}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_id").cast("string")))
    labelled = reviews.where(F.col("sentiment").isin(sorted(class_rows))).select(
        "review_id", "sentiment", digest.alias("digest"), F.substring(digest, 1, digits).alias("bucket")
    )
    earlier = Window.partitionBy("sentiment").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = labelled.groupBy("sentiment", "bucket").agg(F.count(F.lit(1)).alias("n"))
    buckets = buckets.select("sentiment", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("sentiment", "bucket").orderBy("digest", "review_id"))
    return labelled.withColumn("place", place).join(buckets, ["sentiment", "bucket"]).select(
        "review_id", "sentiment", ((F.col("before") + F.col("place") - 1) % FOLDS).cast("int").alias("fold")
    )


def sized_weights(tokens: DataFrame, vocabulary: DataFrame, sizes: Sequence[int], n_reviews: int) -> DataFrame:
    """TF-IDF weights under several vocabulary sizes: ``(review_id, term, w0, w1, ...)``.

    A smaller vocabulary is the beginning of a larger one. A weight is null where the
    term is beyond that size.
    """
    counts = tx.term_counts(tokens, vocabulary, n_reviews)
    raw = counts.join(F.broadcast(vocabulary.select("term", "place", "idf")), "term").withColumn(
        "raw", F.col("count") * F.col("idf")
    )
    review = Window.partitionBy("review_id")
    within = [F.when(F.col("place") <= size, F.col("raw")) for size in sizes]
    return raw.select(
        "review_id", "term", *[(x / F.sqrt(F.sum(x * x).over(review))).alias(f"w{i}") for i, x in enumerate(within)]
    )


def fold_models(
    weights: DataFrame,
    folds: DataFrame,
    vocabulary: DataFrame,
    labels: Sequence[str],
    sizes: Sequence[int],
    alphas: Sequence[float],
) -> DataFrame:
    """What each term says about each class to a model that has not seen the fold.

    ``(fold, term, label, p0, p1, ...)`` with one log probability per size and alpha,
    in this order; the term ``PRIOR`` holds the log of the class's share of rows.
    """
    names = [f"w{i}" for i in range(len(sizes))]
    unseen = F.explode(F.array(*[F.lit(f) for f in range(FOLDS)])).alias("fold")
    others = F.col("fold") != F.col("seen")

    # At most folds x classes x terms rows from here on.
    rows = folds.groupBy(F.col("fold").alias("seen"), F.col("sentiment").alias("label")).agg(F.count("*").alias("n"))
    priors = rows.select("*", unseen).where(others).groupBy("fold", "label").agg(F.sum("n").alias("n"))
    log_prior = F.log(F.col("n") / F.sum("n").over(Window.partitionBy("fold")))
    settings = range(len(sizes) * len(alphas))
    prior_rows = priors.withColumn("p", log_prior).select(
        "fold", F.lit(PRIOR).alias("term"), "label", *[F.col("p").alias(f"p{i}") for i in settings]
    )

    sums = weights.join(folds, "review_id").groupBy(F.col("fold").alias("seen"), F.col("sentiment").alias("label"), "term")
    sums = stored(sums.agg(*[F.sum(w).alias(w) for w in names]), "fold-sums")
    learned = sums.select("*", unseen).where(others).groupBy("fold", "label", "term").agg(*[F.sum(w).alias(w) for w in names])
    grid = vocabulary.select("term", "place", unseen).select("*", F.explode(F.array(*map(F.lit, labels))).alias("label"))
    filled = grid.join(learned, ["fold", "label", "term"], "left")
    within = [F.when(F.col("place") <= size, F.coalesce(w, F.lit(0.0))) for size, w in zip(sizes, names, strict=True)]
    model = Window.partitionBy("fold", "label")
    summed = filled.select("fold", "term", "label", *[w.alias(n) for w, n in zip(within, names, strict=True)]).select(
        "*",
        *[F.sum(n).over(model).alias(f"all_{n}") for n in names],
        *[F.count(n).over(model).alias(f"v_{n}") for n in names],
    )
    logs = [
        F.log((F.col(n) + F.lit(float(alpha))) / (F.col(f"all_{n}") + F.lit(float(alpha)) * F.col(f"v_{n}")))
        for n, alpha in product(names, alphas)
    ]
    return summed.select("fold", "term", "label", *[p.alias(f"p{i}") for i, p in enumerate(logs)]).unionAll(prior_rows)


def unseen_scores(reviews: DataFrame, sizes: Sequence[int], alphas: Sequence[float]) -> DataFrame:
    """Class scores of every labelled review by models that have not seen its fold.

    ``(review_id, sentiment, label, s0, s1, ...)``: one row per review and class, one
    score per size and alpha, in this order. Fails with a clear error when fewer than
    two labels have two or more rows.
    """
    label_rows = {r["sentiment"]: r["n"] for r in reviews.groupBy("sentiment").agg(F.count("*").alias("n")).collect()}
    class_rows = {label: n for label, n in label_rows.items() if label is not None and n >= 2}
    if len(class_rows) < 2:
        raise tx.TooFewClassesError(
            "cross-validation needs at least two labels with two or more rows each; found "
            + (", ".join(sorted(class_rows)) or "none")
        )
    tokens = stored(tx.tokenised(reviews), "tokens")
    n_reviews = sum(label_rows.values())
    vocabulary = tx.token_vocabulary(tokens, n_reviews, max(sizes))
    # The vocabulary is small by its cap, so one task can number it.
    place = F.row_number().over(Window.orderBy(F.desc("total_count"), "term"))
    vocabulary = stored(vocabulary.withColumn("place", place), "vocabulary")
    weights = stored(sized_weights(tokens, vocabulary, sizes, n_reviews), "weights")
    folds = stored(labelled_folds(reviews, class_rows), "folds")
    models = stored(fold_models(weights, folds, vocabulary, sorted(class_rows), sizes, alphas), "fold-models")

    names = [f"w{i}" for i in range(len(sizes))]
    every = folds.select("review_id", F.lit(PRIOR).alias("term"), *[F.lit(1.0).alias(w) for w in names])
    said = weights.unionAll(every).join(folds, "review_id").join(models, ["fold", "term"])
    scores = [F.sum(F.col(w) * F.col(f"p{i}")) for i, (w, _) in enumerate(product(names, alphas))]
    return said.groupBy("review_id", "sentiment", "label").agg(*[s.alias(f"s{i}") for i, s in enumerate(scores)])


def parameter_search(reviews: DataFrame, sizes: Sequence[int] = MAX_TERMS, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Share of labelled reviews predicted as labelled, for each vocabulary size and smoothing value.

    ``(max_terms, alpha, accuracy, is_best)``; the best is the most accurate, then
    the one with fewer terms, then with less smoothing.
    """
    settings = list(product(sizes, alphas))
    scores = unseen_scores(reviews, sizes, alphas)
    # Of equal scores, the first label in alphabetical order wins.
    best = [F.min(F.struct((-F.col(f"s{i}")).alias("s"), "label"))["label"].alias(f"best{i}") for i in range(len(settings))]
    hits = scores.groupBy("review_id", "sentiment").agg(*best).agg(
        *[F.avg((F.col(f"best{i}") == F.col("sentiment")).cast("int")).alias(f"a{i}") for i in range(len(settings))]
    )
    rows = [
        F.struct(F.lit(size).alias("max_terms"), F.lit(float(alpha)).alias("alpha"), F.col(f"a{i}").alias("accuracy"))
        for i, (size, alpha) in enumerate(settings)
    ]
    order = F.struct(-F.col("row.accuracy"), "row.max_terms", "row.alpha")
    first = F.min(order).over(Window.partitionBy())
    return hits.select(F.explode(F.array(*rows)).alias("row")).select("row.*", (order == first).alias("is_best"))


def doubtful_labels(reviews: DataFrame, max_terms: int = tx.MAX_FEATURES, alpha: float = st.ALPHA) -> DataFrame:
    """Reviews whose label differs from what a model that never saw it finds most probable.

    ``(review_id, sentiment, suggested_sentiment, label_probability,
    suggested_probability)``. Other spellings of a label are labels of their own.
    """
    scores = unseen_scores(reviews, [max_terms], [alpha])
    judged = scores.groupBy("review_id", "sentiment").agg(
        F.min(F.struct((-F.col("s0")).alias("s"), "label")).alias("best"),
        F.max(F.when(F.col("label") == F.col("sentiment"), F.col("s0"))).alias("own"),
        F.collect_list("s0").alias("all"),
    )
    total = F.aggregate("all", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s + F.col("best.s")))
    return judged.where("best.label <> sentiment").select(
        "review_id",
        "sentiment",
        F.col("best.label").alias("suggested_sentiment"),
        (F.exp(F.col("own") + F.col("best.s")) / total).alias("label_probability"),
        (1 / total).alias("suggested_probability"),
    )
