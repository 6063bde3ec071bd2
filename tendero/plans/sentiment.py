"""Sentiment jobs over ``reviews``: TF-IDF, stratified split, Naive Bayes, scoring and evaluation.

Defaults: 500 unigram and bigram terms, alpha 1.0, 20% test rows, seed 42.
The SQL constants state the same results in plain SQL; the shared common
table expressions below build the vocabulary, weights, split and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import sentiment as st
from tendero.operators import text as tx
from tendero.plans.full_run import write_sentiment
from tendero.session import fresh_work_path
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _train(spark: SparkSession, data_dir: str) -> st.SentimentRun:
    return st.train_sentiment(_reviews(spark, data_dir))


# Tokens, terms, vocabulary, TF-IDF weights, split and model, as SQL.
SENTIMENT_CTES = r"""
tok AS (SELECT review_id, regexp_extract_all(lower(coalesce(review_text, '')), '[\p{L}\p{N}_]{2,}') AS t FROM reviews),
terms AS (SELECT review_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda k: t[k] || ' ' || t[k + 1]))) AS term
          FROM tok),
tc AS (SELECT review_id, term, count(*) AS "count" FROM terms GROUP BY review_id, term),
nrev AS (SELECT count(*) AS n FROM reviews),
vocab AS (SELECT term, sum("count")::BIGINT AS total_count, count(*) AS doc_freq FROM tc GROUP BY term
          ORDER BY total_count DESC, term LIMIT 500),
voc AS (SELECT term, total_count, doc_freq, ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM vocab, nrev),
raw AS (SELECT tc.review_id, tc.term, tc."count" * voc.idf AS raw FROM tc JOIN voc USING (term)),
w AS (SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw),
cls AS (SELECT sentiment AS label, count(*) AS n_c FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
        HAVING count(*) >= 2),
tot AS (SELECT sum(n_c) AS n, (sum(n_c) * 20 + 99) // 100 AS n_test FROM cls),
q0 AS (SELECT label, (n_test * n_c) // n AS base, (n_test * n_c) % n AS rem, n_test FROM cls, tot),
quota AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= n_test - sum(base) OVER ()
                                THEN 1 ELSE 0 END AS quota FROM q0),
lab AS (SELECT r.review_id, r.sentiment,
               row_number() OVER (PARTITION BY r.sentiment ORDER BY md5('42:' || r.review_id::VARCHAR), r.review_id) AS pos
        FROM reviews r JOIN cls ON r.sentiment = cls.label),
split AS (SELECT lab.review_id, lab.sentiment, lab.pos <= quota.quota AS is_test FROM lab JOIN quota ON lab.sentiment = quota.label),
train AS (SELECT review_id, sentiment AS label FROM split WHERE NOT is_test),
pri AS (SELECT label, ln(count(*) / (SELECT count(*) FROM train)) AS log_prior FROM train GROUP BY label),
wct AS (SELECT t.label, w.term, sum(w.weight) AS w_ct FROM w JOIN train t USING (review_id) GROUP BY t.label, w.term),
g AS (SELECT pri.label, voc.term, pri.log_prior, coalesce(wct.w_ct, 0) AS w_ct
      FROM pri CROSS JOIN voc LEFT JOIN wct ON wct.label = pri.label AND wct.term = voc.term),
model AS (SELECT label, term, log_prior,
                 ln((w_ct + 1.0) / (sum(w_ct) OVER (PARTITION BY label) + 1.0 * (SELECT count(*) FROM voc))) AS log_prob
          FROM g),
ws AS (SELECT w.review_id, m.label, sum(w.weight * m.log_prob) AS s FROM w JOIN model m USING (term) GROUP BY w.review_id, m.label),
sc AS (SELECT r.review_id, pri.label, pri.log_prior + coalesce(ws.s, 0) AS score
       FROM reviews r CROSS JOIN pri LEFT JOIN ws ON ws.review_id = r.review_id AND ws.label = pri.label),
pred AS (SELECT review_id, label AS predicted_sentiment FROM (
           SELECT review_id, label, row_number() OVER (PARTITION BY review_id ORDER BY score DESC, label) AS rn FROM sc)
         WHERE rn = 1),
testpred AS (SELECT s.review_id, s.sentiment, p.predicted_sentiment FROM split s JOIN pred p USING (review_id) WHERE s.is_test)
"""


def prepared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text (null becomes '') and label; fails when fewer than two labels exist."""
    reviews = _reviews(spark, data_dir)
    tx.require_two_labels(reviews)
    return tx.prepared_reviews(reviews)


PREPARED_REVIEWS_SQL = """
SELECT review_id, coalesce(review_text, '') AS text, sentiment AS label FROM reviews
"""


def sentiment_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels with their row counts and whether they take part in training."""
    return st.sentiment_classes(_reviews(spark, data_dir))


SENTIMENT_CLASSES_SQL = """
SELECT sentiment AS label, count(*) AS rows, count(*) >= 2 AS is_class
FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
"""


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every unigram and bigram in each review."""
    reviews = _reviews(spark, data_dir)
    return tx.review_term_counts(reviews, n_reviews=reviews.count())


REVIEW_TERM_COUNTS_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT review_id, term, "count" FROM tc
"""


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 most frequent terms with document frequency and idf."""
    reviews = _reviews(spark, data_dir)
    return tx.token_vocabulary(tx.tokenised(reviews), reviews.count())


TFIDF_VOCABULARY_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT term, total_count, doc_freq, idf FROM voc
"""


def review_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised TF-IDF weight of each vocabulary term in each review."""
    reviews = _reviews(spark, data_dir)
    n_reviews = reviews.count()
    tokens = stored(tx.tokenised(reviews), "tokens")
    vocabulary = stored(tx.token_vocabulary(tokens, n_reviews), "vocabulary")
    return tx.tfidf_weights(tx.term_counts(tokens, vocabulary, n_reviews), vocabulary)


REVIEW_TFIDF_WEIGHTS_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT review_id, term, weight FROM w
"""


def sentiment_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 split of the labelled reviews, repeatable by seed."""
    reviews = _reviews(spark, data_dir)
    return st.train_test_split(reviews, st.class_counts(st.sentiment_classes(reviews)))


SENTIMENT_TRAIN_TEST_SPLIT_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT review_id, sentiment, is_test FROM split
"""


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class log priors and per-term log probabilities of the fitted model."""
    return _train(spark, data_dir).model.params


NAIVE_BAYES_MODEL_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT label, term, log_prior, log_prob FROM model
"""


def sentiment_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted label of every test review."""
    return _train(spark, data_dir).test_predictions().select("review_id", "sentiment", "predicted_sentiment")


SENTIMENT_TEST_PREDICTIONS_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT review_id, sentiment, predicted_sentiment FROM testpred
"""


def sentiment_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each class for every review under the fitted model."""
    run = _train(spark, data_dir)
    return st.predict_proba(run.model, run.scores())


SENTIMENT_CLASS_PROBABILITIES_SQL = f"""
WITH {SENTIMENT_CTES},
m AS (SELECT review_id, label, score - max(score) OVER (PARTITION BY review_id) AS d FROM sc)
SELECT review_id, label, exp(d) / sum(exp(d)) OVER (PARTITION BY review_id) AS probability FROM m
"""


def sentiment_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 terms with the highest log probability in each class."""
    return st.top_terms(_train(spark, data_dir).model)


SENTIMENT_TOP_TERMS_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT label, rank, term, log_prob FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY round(log_prob, 10) DESC, term) AS INTEGER) AS rank, term, log_prob
  FROM model) WHERE rank <= 15
"""


def sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, correct predictions and accuracy."""
    return st.accuracy(_train(spark, data_dir).test_predictions())


SENTIMENT_ACCURACY_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT count(*) AS test_rows, count(*) FILTER (WHERE sentiment = predicted_sentiment) AS correct,
       count(*) FILTER (WHERE sentiment = predicted_sentiment) / count(*) AS accuracy
FROM testpred
"""


def sentiment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test counts by actual and predicted class, every pair of classes included."""
    run = _train(spark, data_dir)
    classes = sorted(st.class_counts(run.classes))
    return st.confusion_matrix(run.test_predictions(), classes)


SENTIMENT_CONFUSION_MATRIX_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT a.label AS actual, p.label AS predicted,
       (SELECT count(*) FROM testpred t WHERE t.sentiment = a.label AND t.predicted_sentiment = p.label) AS "count"
FROM cls a CROSS JOIN cls p
"""


def sentiment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted averages."""
    return st.classification_report(_train(spark, data_dir).test_predictions())


SENTIMENT_CLASSIFICATION_REPORT_SQL = f"""
WITH {SENTIMENT_CTES},
labels AS (SELECT sentiment AS label FROM testpred UNION SELECT predicted_sentiment FROM testpred),
per AS (SELECT l.label,
               coalesce((SELECT count(*) FROM testpred t WHERE t.sentiment = l.label AND t.predicted_sentiment = l.label)
                        / nullif((SELECT count(*) FROM testpred t WHERE t.predicted_sentiment = l.label), 0), 0) AS precision,
               coalesce((SELECT count(*) FROM testpred t WHERE t.sentiment = l.label AND t.predicted_sentiment = l.label)
                        / nullif((SELECT count(*) FROM testpred t WHERE t.sentiment = l.label), 0), 0) AS recall,
               (SELECT count(*) FROM testpred t WHERE t.sentiment = l.label) AS support
        FROM labels l),
perf AS (SELECT label, precision, recall,
                CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1, support
         FROM per),
allrows AS (
  SELECT label, precision, recall, f1, support FROM perf
  UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM perf
  UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                   sum(f1 * support) / sum(support), sum(support) FROM perf)
SELECT label, round_even(precision * 1000, 0) / 1000 AS precision, round_even(recall * 1000, 0) / 1000 AS recall,
       round_even(f1 * 1000, 0) / 1000 AS f1, support::BIGINT AS support
FROM allrows
"""


def sentiment_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with all its columns plus ``predicted_sentiment``.

    Logs the test accuracy, the confusion matrix and the per-class report, and writes
    the classified reviews and the model under the shared work folder.
    """
    out_dir = fresh_work_path(spark, "sentiment")
    write_sentiment(_reviews(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/classified_reviews")


SENTIMENT_CLASSIFICATION_SQL = f"""
WITH {SENTIMENT_CTES}
SELECT r.*, p.predicted_sentiment FROM reviews r LEFT JOIN pred p USING (review_id)
"""
