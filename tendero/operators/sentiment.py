"""Sentiment classification: classes, stratified split, multinomial Naive Bayes, evaluation.

The fitted model is small -- one row per class and vocabulary term -- and is
the only thing broadcast. Scoring turns it into one column of log
probabilities per class, so that each review's class scores come out of one
aggregation by ``review_id`` (which reuses the text's partitioning) instead of
a join of reviews with classes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions import round_half_even
from tendero.operators import text as tx
from tendero.sources.sinks import stored

TEST_PCT = 20
SEED = 42
ALPHA = 1.0
TOP_TERMS = 15
# Rows of a class are ranked inside buckets of their hash's leading hex digits, at most about so many in each.
SPLIT_BUCKET_ROWS = 10_000


def sentiment_classes(reviews: DataFrame) -> DataFrame:
    """Distinct non-null labels with their row counts; ``is_class`` when a label has two or more rows."""
    return (
        reviews.where(F.col("sentiment").isNotNull())
        .groupBy(F.col("sentiment").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("is_class", F.col("rows") >= 2)
    )


def class_counts(classes: DataFrame) -> dict[str, int]:
    """Label to row count for the trainable classes (a model-sized result)."""
    return {r["label"]: r["rows"] for r in classes.where("is_class").collect()}


def split_quotas(counts: dict[str, int], test_pct: float = TEST_PCT) -> dict[str, int]:
    """Test rows per class: ``n_test = ceil(n * pct / 100)`` shared by largest remainder.

    Each class gets ``floor(n_test * n_c / n)``; the remaining rows go one each
    to the classes with the largest fractional part, ties by label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_test = math.ceil(Fraction(str(test_pct)) * n / 100)
    base = {c: (n_test * k) // n for c, k in counts.items()}
    rest = n_test - sum(base.values())
    by_remainder = sorted(counts, key=lambda c: (-((n_test * counts[c]) % n), c))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base


def train_test_split(reviews: DataFrame, counts: dict[str, int], test_pct: float = TEST_PCT, seed: int = SEED) -> DataFrame:
    """Stratified, repeatable split of the labelled rows: ``review_id``, ``sentiment``, ``is_test``.

    Within a class, rows are ranked by the MD5 hex digest of ``'<seed>:<review_id>'``
    (ties by ``review_id``) and the first quota rows are test rows. Instead of
    sorting each class in one task, rows are counted per class and hash-prefix
    bucket; buckets wholly before the quota are test, buckets wholly after are
    training, and only the one bucket per class that straddles the quota is
    ranked row by row.
    """
    quotas = split_quotas(counts, test_pct)
    classes = sorted(quotas)
    labelled = reviews.where(F.col("sentiment").isin(classes)).select(
        "review_id",
        "sentiment",
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_id").cast("string"))).alias("_h"),
    )
    digits = len(f"{max(counts.values(), default=0) // SPLIT_BUCKET_ROWS:x}")
    labelled = labelled.withColumn("_bucket", F.substring("_h", 1, digits))
    quota_of = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(quotas[c]))])

    buckets = labelled.groupBy("sentiment", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(
        Window.partitionBy("sentiment").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    state = buckets.select(
        "sentiment",
        "_bucket",
        (running - F.col("_n")).alias("_before"),
        F.col("_n"),
        F.element_at(quota_of, F.col("sentiment")).alias("_quota"),
    ).select(
        "sentiment",
        "_bucket",
        F.when(F.col("_before") + F.col("_n") <= F.col("_quota"), F.lit("test"))
        .when(F.col("_before") >= F.col("_quota"), F.lit("train"))
        .otherwise(F.lit("edge"))
        .alias("_state"),
        (F.col("_quota") - F.col("_before")).alias("_need"),
    )
    tagged = labelled.join(state, ["sentiment", "_bucket"])
    settled = tagged.where(F.col("_state") != "edge").select(
        "review_id", "sentiment", (F.col("_state") == "test").alias("is_test")
    )
    rank = F.row_number().over(Window.partitionBy("sentiment", "_bucket").orderBy("_h", "review_id"))
    edge = (
        tagged.where(F.col("_state") == "edge")
        .withColumn("_pos", rank)
        .select("review_id", "sentiment", (F.col("_pos") <= F.col("_need")).alias("is_test"))
    )
    return settled.unionByName(edge)


@dataclass
class NaiveBayesModel:
    """A fitted multinomial Naive Bayes model over a TF-IDF vocabulary.

    ``params`` has one row per class and term (``label, term, log_prior,
    log_prob``); ``priors`` maps class to log prior. Both are model-sized.
    """

    classes: list[str]
    priors: dict[str, float]
    params: DataFrame
    vocabulary: DataFrame
    n_reviews: int
    alpha: float

    def wide(self) -> DataFrame:
        """One row per vocabulary term with one log-probability column per class."""
        return self.params.groupBy("term").agg(
            *[F.max(F.when(F.col("label") == c, F.col("log_prob"))).alias(f"_s{i}") for i, c in enumerate(self.classes)]
        )

    def save(self, path: str) -> None:
        """Write the parameters, vocabulary and settings under ``path`` (replacing earlier ones)."""
        self.params.write.mode("overwrite").parquet(f"{path}/params")
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        spark = self.params.sparkSession
        spark.createDataFrame([(self.n_reviews, float(self.alpha))], "n_reviews long, alpha double").write.mode(
            "overwrite"
        ).parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark, path: str) -> "NaiveBayesModel":
        """Read a model written by ``save``; only the class priors (one row per class) reach the driver."""
        params = spark.read.parquet(f"{path}/params")
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        settings = spark.read.parquet(f"{path}/settings").first()
        priors = {r["label"]: r["log_prior"] for r in params.select("label", "log_prior").distinct().collect()}
        return cls(sorted(priors), priors, params, vocabulary, settings["n_reviews"], settings["alpha"])


def fit_naive_bayes(
    weights: DataFrame,
    split: DataFrame,
    vocabulary: DataFrame,
    n_reviews: int,
    alpha: float = ALPHA,
    train_sizes: dict[str, int] | None = None,
) -> NaiveBayesModel:
    """Fit class priors (unsmoothed) and smoothed per-term log probabilities on the training rows.

    ``log_prior = ln(n_c / n_train)`` and
    ``log_prob = ln((w_ct + alpha) / (w_c + alpha * V))`` where ``w_ct`` sums the
    training TF-IDF weights of term t in class c and V is the vocabulary size.
    ``train_sizes`` (training rows per class) may be passed when known, which
    saves a pass over the split.
    """
    train = split.where(~F.col("is_test")).select("review_id", F.col("sentiment").alias("label"))
    if train_sizes is None:
        train_sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: n for c, n in train_sizes.items() if n > 0}
    classes = sorted(sizes)
    n_train = sum(sizes.values())
    priors = {c: math.log(sizes[c] / n_train) for c in classes}

    w_ct = (
        weights.join(train, "review_id")
        .groupBy("label", "term")
        .agg(F.sum("weight").alias("w_ct"))
    )
    # Classes x vocabulary: at most (number of classes) * max_features rows.
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
    prior_of = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(priors[c]))])
    per_class = Window.partitionBy("label")
    params = (
        grid.join(w_ct, ["label", "term"], "left")
        .withColumn("w_ct", F.coalesce(F.col("w_ct"), F.lit(0.0)))
        .withColumn("w_c", F.sum("w_ct").over(per_class))
        .withColumn("v", F.count(F.lit(1)).over(per_class))
        .select(
            "label",
            "term",
            F.element_at(prior_of, F.col("label")).alias("log_prior"),
            F.log((F.col("w_ct") + F.lit(alpha)) / (F.col("w_c") + F.lit(alpha) * F.col("v"))).alias("log_prob"),
        )
    )
    return NaiveBayesModel(classes, priors, params, vocabulary, n_reviews, alpha)


def class_scores(
    model: NaiveBayesModel, weights: DataFrame, review_ids: DataFrame, wide: DataFrame | None = None
) -> DataFrame:
    """``review_id`` plus one score column per class: log prior plus the weighted log probabilities.

    Reviews without vocabulary terms get the priors alone. ``wide`` may pass
    an already materialised ``model.wide()``.
    """
    classes = model.classes
    cols = [f"_s{i}" for i in range(len(classes))]
    wide = model.wide() if wide is None else wide
    sums = (
        weights.join(F.broadcast(wide), "term")
        .groupBy("review_id")
        .agg(*[F.sum(F.col("weight") * F.col(s)).alias(s) for s in cols])
    )
    return review_ids.select("review_id").join(sums, "review_id", "left").select(
        "review_id",
        *[(F.lit(model.priors[c]) + F.coalesce(F.col(s), F.lit(0.0))).alias(s) for c, s in zip(classes, cols)],
    )


def _argmax(classes: list[str], cols: list[str]) -> F.Column:
    best = F.greatest(*[F.col(s) for s in cols]) if len(cols) > 1 else F.col(cols[0])
    return F.coalesce(*[F.when(F.col(s) == best, F.lit(c)) for c, s in zip(classes, cols)])


def predict(model: NaiveBayesModel, scores: DataFrame) -> DataFrame:
    """``review_id`` and ``predicted_sentiment``: highest score, ties to the first class by code point."""
    cols = [f"_s{i}" for i in range(len(model.classes))]
    return scores.select("review_id", _argmax(model.classes, cols).alias("predicted_sentiment"))


def _softmax_parts(classes: list[str], scores: DataFrame) -> DataFrame:
    """Scores plus ``_e<i> = exp(score_i - max)`` per class and their sum ``_total``.

    Built in stages (max, then exponentials, then the sum) so that the
    projection stays small enough for whole-stage code generation when there
    are many classes.
    """
    cols = [f"_s{i}" for i in range(len(classes))]
    best = F.greatest(*[F.col(s) for s in cols]) if len(cols) > 1 else F.col(cols[0])
    staged = scores.select("review_id", *cols, best.alias("_best"))
    staged = staged.select(
        "review_id", *cols, *[F.exp(F.col(s) - F.col("_best")).alias(f"_e{i}") for i, s in enumerate(cols)]
    )
    total = F.col("_e0")
    for i in range(1, len(cols)):
        total = total + F.col(f"_e{i}")
    return staged.select("*", total.alias("_total"))


def predict_proba(model: NaiveBayesModel, scores: DataFrame) -> DataFrame:
    """One row per review and class with the softmax of the class scores."""
    parts = _softmax_parts(model.classes, scores)
    probs = F.array(
        *[
            F.struct(F.lit(c).alias("label"), (F.col(f"_e{i}") / F.col("_total")).alias("probability"))
            for i, c in enumerate(model.classes)
        ]
    )
    return parts.select("review_id", F.explode(probs).alias("p")).select("review_id", "p.label", "p.probability")


def predict_with_probability(model: NaiveBayesModel, scores: DataFrame) -> DataFrame:
    """``review_id``, ``predicted_sentiment`` and the predicted class's probability.

    The predicted class has the highest score, so its share is ``1 / _total``.
    """
    classes = model.classes
    cols = [f"_s{i}" for i in range(len(classes))]
    parts = _softmax_parts(classes, scores)
    return parts.select(
        "review_id",
        _argmax(classes, cols).alias("predicted_sentiment"),
        (F.lit(1.0) / F.col("_total")).alias("probability"),
    )


def accuracy(test_predictions: DataFrame) -> DataFrame:
    """Test rows, correct predictions and their share."""
    correct = F.sum(F.when(F.col("sentiment") == F.col("predicted_sentiment"), 1).otherwise(0))
    return test_predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.coalesce(correct, F.lit(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.nullif(F.col("test_rows"), F.lit(0)))


def confusion_matrix(test_predictions: DataFrame, classes: list[str]) -> DataFrame:
    """Counts by (actual, predicted) over every pair of classes, zero cells included."""
    labels = F.array(*[F.lit(c) for c in classes])
    grid = (
        test_predictions.sparkSession.range(1)
        .select(F.explode(labels).alias("actual"))
        .select("actual", F.explode(labels).alias("predicted"))
    )
    counts = test_predictions.groupBy(
        F.col("sentiment").alias("actual"), F.col("predicted_sentiment").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def classification_report(test_predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label, plus macro and weighted averages (3 decimals)."""
    actual = test_predictions.groupBy(F.col("sentiment").alias("label")).agg(F.count(F.lit(1)).alias("support"))
    predicted = test_predictions.groupBy(F.col("predicted_sentiment").alias("label")).agg(
        F.count(F.lit(1)).alias("n_pred")
    )
    hits = (
        test_predictions.where(F.col("sentiment") == F.col("predicted_sentiment"))
        .groupBy(F.col("sentiment").alias("label"))
        .agg(F.count(F.lit(1)).alias("tp"))
    )
    per = actual.join(predicted, "label", "full").join(hits, "label", "left").fillna(0, ["support", "n_pred", "tp"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select("label", precision.alias("precision"), recall.alias("recall"), "support")
    f1 = F.coalesce(
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0),
    )
    per = stored(per.withColumn("f1", f1), "class-report")
    total = F.sum("support")
    macro = per.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.alias("support"),
    )
    weighted = per.agg(
        F.lit("weighted avg").alias("label"),
        *[
            F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), total), F.lit(0.0)).alias(m)
            for m in ("precision", "recall", "f1")
        ],
        total.alias("support"),
    )
    rows = per.select("label", "precision", "recall", "f1", "support").unionByName(macro).unionByName(weighted)
    return rows.select(
        "label",
        *[round_half_even(m, 3).alias(m) for m in ("precision", "recall", "f1")],
        F.col("support").cast("bigint").alias("support"),
    )


def top_terms(model: NaiveBayesModel, n: int = TOP_TERMS) -> DataFrame:
    """Per class, the n terms with the highest log probability, ties by term.

    Log probabilities are compared at 10 decimals, so terms whose values are
    equal but summed in a different order still tie and fall back to the term.
    """
    w = Window.partitionBy("label").orderBy(F.round("log_prob", 10).desc(), F.col("term").asc())
    return (
        model.params.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("label", "rank", "term", "log_prob")
    )


@dataclass
class SentimentRun:
    """Everything one training run produces, computed lazily from the reviews."""

    reviews: DataFrame
    vocabulary: DataFrame
    weights: DataFrame
    classes: DataFrame
    split: DataFrame
    model: NaiveBayesModel

    def scores(self) -> DataFrame:
        return class_scores(self.model, self.weights, self.reviews)

    def predictions(self) -> DataFrame:
        return predict(self.model, self.scores())

    def test_predictions(self, predictions: DataFrame | None = None) -> DataFrame:
        """Actual and predicted label of the test reviews, from ``predictions`` where those exist already."""
        test = self.split.where("is_test").select("review_id", "sentiment")
        return test.join(self.predictions() if predictions is None else predictions, "review_id")


def train_sentiment(
    reviews: DataFrame,
    max_features: int = tx.MAX_FEATURES,
    test_pct: float = TEST_PCT,
    seed: int = SEED,
    alpha: float = ALPHA,
) -> SentimentRun:
    """Vocabulary and TF-IDF on all reviews, stratified split, Naive Bayes on the training rows.

    Fails with a clear error when fewer than two labels exist. The term
    weights are stored because the fit and the scoring both read them.
    """
    # One pass gives the label guard, the class sizes and the number of reviews.
    label_rows = {r["sentiment"]: r["n"] for r in reviews.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n")).collect()}
    labels = [lab for lab in label_rows if lab is not None]
    if len(labels) < 2:
        raise tx.TooFewClassesError(
            f"sentiment needs at least two distinct labels to train a classifier; found {len(labels)}"
        )
    counts_by_class = {lab: n for lab, n in label_rows.items() if lab is not None and n >= 2}
    if len(counts_by_class) < 2:
        raise tx.TooFewClassesError(
            "sentiment needs at least two labels with two or more rows each; found "
            + (", ".join(sorted(counts_by_class)) or "none")
        )
    n_reviews = sum(label_rows.values())
    quotas = split_quotas(counts_by_class, test_pct)
    train_sizes = {c: counts_by_class[c] - quotas[c] for c in counts_by_class}
    tokens = stored(tx.tokenised(reviews), "tokens")
    vocabulary = stored(tx.token_vocabulary(tokens, n_reviews, max_features), "vocabulary")
    weights = stored(tx.tfidf_weights(tx.term_counts(tokens, vocabulary, n_reviews), vocabulary), "weights")
    split = stored(train_test_split(reviews, counts_by_class, test_pct, seed), "split")
    model = fit_naive_bayes(weights, split, vocabulary, n_reviews, alpha, train_sizes)
    model.params = stored(model.params, "class-terms")
    return SentimentRun(reviews, vocabulary, weights, sentiment_classes(reviews), split, model)
