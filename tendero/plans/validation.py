"""Jobs that judge reviews by models fitted on the others, and the themes of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import topics as tp
from tendero.operators import validation as vd
from tendero.plans.sentiment import SENTIMENT_CTES
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table


def sentiment_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of the sentiment classifier per vocabulary size and smoothing value."""
    return vd.parameter_search(read_table(spark, data_dir, "reviews"))


def review_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose label contradicts their text, to correct before training on them.

    The list is written to the shared work folder.
    """
    return stored(vd.doubtful_labels(read_table(spark, data_dir, "reviews")), "doubtful-labels")


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers write about, and how common each theme is per sentiment label."""
    return tp.topic_shares(*tp.review_topics(read_table(spark, data_dir, "reviews")))


# Scores of every labelled review by models fitted on the other folds, for each setting.
FOLD_CTES = f"""
{SENTIMENT_CTES},
folded AS (SELECT review_id, sentiment AS actual, (pos - 1) % 5 AS fold FROM lab),
ranked AS (SELECT term, row_number() OVER (ORDER BY sum("count") DESC, term) AS place,
                  ln((1 + any_value(n)) / (1 + count(*))) + 1 AS idf FROM tc, nrev GROUP BY term),
sized AS (SELECT max_terms, term, idf FROM ranked JOIN (SELECT unnest([100, 500, 2000]) AS max_terms) ON place <= max_terms),
sraw AS (SELECT max_terms, review_id, term, "count" * idf AS raw FROM tc JOIN sized USING (term)),
sw AS (SELECT max_terms, review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY max_terms, review_id)) AS weight FROM sraw),
held AS (SELECT unnest(range(5)) AS held),
fpri AS (SELECT held, actual AS label, ln(count(*) / sum(count(*)) OVER (PARTITION BY held)) AS log_prior
         FROM held JOIN folded ON fold <> held GROUP BY held, actual),
fsum AS (SELECT max_terms, held, actual AS label, term, sum(weight) AS w_ct
         FROM sw JOIN folded USING (review_id) JOIN held ON fold <> held GROUP BY ALL),
fgrid AS (SELECT s.max_terms, p.held, p.label, s.term, coalesce(w_ct, 0) AS w_ct
          FROM sized s CROSS JOIN fpri p LEFT JOIN fsum f
          ON f.max_terms = s.max_terms AND f.held = p.held AND f.label = p.label AND f.term = s.term),
alphas AS (SELECT unnest([0.1, 1.0, 2.0])::DOUBLE AS alpha),
fmodel AS (SELECT max_terms, alpha, held, label, term,
                  ln((w_ct + alpha) / (sum(w_ct) OVER m + alpha * count(*) OVER m)) AS log_prob
           FROM fgrid, alphas WINDOW m AS (PARTITION BY max_terms, alpha, held, label)),
fsaid AS (SELECT max_terms, alpha, review_id, m.label, sum(weight * log_prob) AS s
          FROM folded f JOIN sw USING (review_id) JOIN fmodel m USING (max_terms, term) WHERE m.held = f.fold GROUP BY ALL),
fscore AS (SELECT g.max_terms, g.alpha, f.review_id, f.actual AS sentiment, p.label, log_prior + coalesce(s, 0) AS score
           FROM folded f JOIN fpri p ON p.held = f.fold CROSS JOIN (SELECT DISTINCT max_terms, alpha FROM sized, alphas) g
           LEFT JOIN fsaid s ON s.max_terms = g.max_terms AND s.alpha = g.alpha AND s.review_id = f.review_id AND s.label = p.label),
fbest AS (SELECT *, row_number() OVER (PARTITION BY max_terms, alpha, review_id ORDER BY score DESC, label) AS rn FROM fscore)
"""

SENTIMENT_PARAMETER_SEARCH_SQL = f"""
WITH {FOLD_CTES}
SELECT max_terms, alpha, avg((label = sentiment)::INT) AS accuracy,
       row_number() OVER (ORDER BY avg((label = sentiment)::INT) DESC, max_terms, alpha) = 1 AS is_best
FROM fbest WHERE rn = 1 GROUP BY max_terms, alpha
"""

REVIEW_LABEL_AUDIT_SQL = f"""
WITH {FOLD_CTES},
chosen AS (SELECT * FROM fbest WHERE max_terms = 500 AND alpha = 1.0),
shares AS (SELECT *, exp(score - max(score) OVER r) AS e FROM chosen WINDOW r AS (PARTITION BY review_id)),
probs AS (SELECT *, e / sum(e) OVER (PARTITION BY review_id) AS probability FROM shares)
SELECT b.review_id, b.sentiment, b.label AS suggested_sentiment, o.probability AS label_probability,
       b.probability AS suggested_probability
FROM probs b JOIN probs o ON o.review_id = b.review_id AND o.label = b.sentiment
WHERE b.rn = 1 AND b.label <> b.sentiment
"""
