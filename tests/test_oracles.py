"""Each job against its plain-SQL statement, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tendero.plans import accounts as ac
from tendero.plans import baskets as mb
from tendero.plans import catalogue as cat
from tendero.plans import full_run as fr
from tendero.plans import inputs as ip
from tendero.plans import geography as geo
from tendero.plans import overview as ov
from tendero.plans import products as pd
from tendero.plans import segments as sg
from tendero.plans import recommendations as rc
from tendero.plans import sentiment as sn
from tendero.plans import validation as vl
from tendero.streaming import reviews as sr
from tendero.streaming import review_orders as ro
from tendero.streaming import sales as ss

CASES = [
    ("sales_kpis", ov.sales_kpis, ov.SALES_KPIS_SQL, None),
    ("review_kpis", ov.review_kpis, ov.REVIEW_KPIS_SQL, None),
    ("table_sizes", ov.table_sizes, ov.TABLE_SIZES_SQL, ["table_name"]),
    ("overview_dashboard", ov.overview_dashboard, ov.OVERVIEW_DASHBOARD_SQL, None),
    ("sales_by_category", ov.sales_by_category, ov.SALES_BY_CATEGORY_SQL, ["category"]),
    ("monthly_sales_trend", ov.monthly_sales_trend, ov.MONTHLY_SALES_TREND_SQL, ["month"]),
    ("rating_distribution", ov.rating_distribution, ov.RATING_DISTRIBUTION_SQL, ["rating"]),
    ("sentiment_distribution", ov.sentiment_distribution, ov.SENTIMENT_DISTRIBUTION_SQL, ["sentiment"]),
    ("sales_by_place", geo.sales_by_place, geo.SALES_BY_PLACE_SQL, ["place"]),
    ("geography_report", geo.geography_report, geo.GEOGRAPHY_REPORT_SQL, ["place"]),
    ("place_category_sales", geo.place_category_sales, geo.PLACE_CATEGORY_SALES_SQL, ["place", "category"]),
    ("leading_category", geo.leading_category, geo.LEADING_CATEGORY_SQL, ["place"]),
    ("place_report", geo.place_report, geo.PLACE_REPORT_SQL, ["place"]),
    ("order_baskets", mb.order_baskets, mb.ORDER_BASKETS_SQL, ["order_id"]),
    ("basket_size_distribution", mb.basket_size_distribution, mb.BASKET_SIZE_DISTRIBUTION_SQL, ["size"]),
    ("frequent_itemsets", mb.frequent_itemsets, mb.FREQUENT_ITEMSETS_SQL, ["items"]),
    ("association_rules_all", mb.association_rules_all, mb.ASSOCIATION_RULES_ALL_SQL, ["antecedents", "consequents"]),
    ("filtered_rules", mb.filtered_rules, mb.FILTERED_RULES_SQL, ["antecedents", "consequents"]),
    ("market_basket_rules", mb.market_basket_rules, mb.MARKET_BASKET_RULES_SQL, ["antecedents", "consequents"]),
    ("mining_summary", mb.mining_summary, mb.MINING_SUMMARY_SQL, None),
    ("top_rule_labels", mb.top_rule_labels, mb.TOP_RULE_LABELS_SQL, ["rank"]),
    ("product_pair_cooccurrence", mb.product_pair_cooccurrence, mb.PRODUCT_PAIR_COOCCURRENCE_SQL, ["product_a", "product_b"]),
    ("basket_recommendations", mb.basket_recommendations, mb.BASKET_RECOMMENDATIONS_SQL, ["order_id", "product_name"]),
    ("prepared_reviews", sn.prepared_reviews, sn.PREPARED_REVIEWS_SQL, ["review_id"]),
    ("sentiment_classes", sn.sentiment_classes, sn.SENTIMENT_CLASSES_SQL, ["label"]),
    ("review_term_counts", sn.review_term_counts, sn.REVIEW_TERM_COUNTS_SQL, ["review_id", "term"]),
    ("tfidf_vocabulary", sn.tfidf_vocabulary, sn.TFIDF_VOCABULARY_SQL, ["term"]),
    ("review_tfidf_weights", sn.review_tfidf_weights, sn.REVIEW_TFIDF_WEIGHTS_SQL, ["review_id", "term"]),
    ("sentiment_train_test_split", sn.sentiment_train_test_split, sn.SENTIMENT_TRAIN_TEST_SPLIT_SQL, ["review_id"]),
    ("naive_bayes_model", sn.naive_bayes_model, sn.NAIVE_BAYES_MODEL_SQL, ["label", "term"]),
    ("sentiment_test_predictions", sn.sentiment_test_predictions, sn.SENTIMENT_TEST_PREDICTIONS_SQL, ["review_id"]),
    (
        "sentiment_class_probabilities",
        sn.sentiment_class_probabilities,
        sn.SENTIMENT_CLASS_PROBABILITIES_SQL,
        ["review_id", "label"],
    ),
    ("sentiment_top_terms", sn.sentiment_top_terms, sn.SENTIMENT_TOP_TERMS_SQL, ["label", "rank"]),
    ("sentiment_accuracy", sn.sentiment_accuracy, sn.SENTIMENT_ACCURACY_SQL, None),
    ("sentiment_confusion_matrix", sn.sentiment_confusion_matrix, sn.SENTIMENT_CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    (
        "sentiment_classification_report",
        sn.sentiment_classification_report,
        sn.SENTIMENT_CLASSIFICATION_REPORT_SQL,
        ["label"],
    ),
    ("sentiment_classification", sn.sentiment_classification, sn.SENTIMENT_CLASSIFICATION_SQL, ["review_id"]),
    (
        "sentiment_parameter_search",
        vl.sentiment_parameter_search,
        vl.SENTIMENT_PARAMETER_SEARCH_SQL,
        ["max_terms", "alpha"],
    ),
    ("review_label_audit", vl.review_label_audit, vl.REVIEW_LABEL_AUDIT_SQL, ["review_id"]),
    ("customer_features", sg.customer_features, sg.CUSTOMER_FEATURES_SQL, ["customer_id"]),
    ("standardized_features", sg.standardized_features, sg.STANDARDIZED_FEATURES_SQL, ["customer_id"]),
    ("customer_review_profile", sg.customer_review_profile, sg.CUSTOMER_REVIEW_PROFILE_SQL, ["customer_id"]),
    ("customer_accounts_latest", ac.customer_accounts_latest, ac.CUSTOMER_ACCOUNTS_LATEST_SQL, ["customer_id"]),
    (
        "orders_with_account_at_purchase",
        ac.orders_with_account_at_purchase,
        ac.ORDERS_WITH_ACCOUNT_AT_PURCHASE_SQL,
        ["order_id", "customer_id"],
    ),
    (
        "customer_product_recommendations",
        rc.customer_product_recommendations,
        rc.CUSTOMER_PRODUCT_RECOMMENDATIONS_SQL,
        ["customer_id", "rank"],
    ),
    (
        "streaming_reviews_with_orders",
        ro.streaming_reviews_with_orders,
        ro.STREAMING_REVIEWS_WITH_ORDERS_SQL,
        ["review_id"],
    ),
    ("load_validated_inputs", ip.load_validated_inputs, ip.LOAD_VALIDATED_INPUTS_SQL, ["table_name"]),
    ("streaming_sales_kpis", ss.streaming_sales_kpis, ss.STREAMING_SALES_KPIS_SQL, None),
    ("streaming_place_sales", ss.streaming_place_sales, ss.STREAMING_PLACE_SALES_SQL, ["place"]),
    ("streaming_daily_sales", ss.streaming_daily_sales, ss.STREAMING_DAILY_SALES_SQL, ["day", "place"]),
    ("streaming_review_kpis", sr.streaming_review_kpis, sr.STREAMING_REVIEW_KPIS_SQL, ["day"]),
    ("streaming_review_scoring", sr.streaming_review_scoring, sr.STREAMING_REVIEW_SCORING_SQL, ["review_id"]),
    ("full_analysis_run", fr.full_analysis_run, fr.FULL_ANALYSIS_RUN_SQL, ["export_name"]),
    ("sales_by_zone", cat.sales_by_zone, cat.SALES_BY_ZONE_SQL, ["zone"]),
    ("product_price_realization", cat.product_price_realization, cat.PRODUCT_PRICE_REALIZATION_SQL, ["product_id"]),
    ("product_review_scorecard", pd.product_review_scorecard, pd.PRODUCT_REVIEW_SCORECARD_SQL, ["product_id"]),
    ("product_returns", pd.product_returns, pd.PRODUCT_RETURNS_SQL, ["product_id"]),
    (
        "replenishment_reminders",
        pd.replenishment_reminders,
        pd.REPLENISHMENT_REMINDERS_SQL,
        ["customer_id", "product_id"],
    ),
    (
        "basket_rules_backtest",
        pd.basket_rules_backtest,
        pd.BASKET_RULES_BACKTEST_SQL,
        ["antecedents", "consequents"],
    ),
    ("repeat_purchase_rate", sg.repeat_purchase_rate, sg.REPEAT_PURCHASE_RATE_SQL, ["cohort_month"]),
]


def _run(spark, data_dir, job, sql, key):
    actual = rows_of_spark(job(spark, data_dir))
    expected = rows_of_duck(duck(data_dir), sql)
    assert_same_rows(actual, expected, key)
    return actual


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, name, job, sql, key):
    actual = _run(spark, sf001, job, sql, key)
    assert actual, f"{name} returned no rows"


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    _run(spark, odd_dir, job, sql, key)
