"""Plan shapes that matter at scale: pruned scans, pushed filters, few shuffles, local joins."""

from __future__ import annotations

import re

from tendero.operators import baskets as mb
from tendero.operators import dimensions as dm
from tendero.operators import geography as geo
from tendero.operators import text as tx
from tendero.operators import validation as vd
from tendero.sources.tables import read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _tree(plan: str) -> str:
    """The operator tree printed before the numbered node details."""
    return plan.split("\n\n(1)")[0]


def test_basket_scan_is_pruned_and_pre_aggregated(spark, sf001, capsys):
    plan = _plan(mb.order_baskets(read_table(spark, sf001, "order_lines")), capsys)
    assert "ReadSchema: struct<order_id:bigint,product_name:string,quantity:bigint>" in plan
    assert "IsNotNull(order_id)" in plan and "IsNotNull(product_name)" in plan
    tree = _tree(plan)
    # A partial aggregate sits below the first exchange: lines are combined map-side.
    first_exchange = tree.rfind("Exchange")
    assert "HashAggregate" in tree[first_exchange:]


def test_review_text_is_shuffled_once_for_term_counts(spark, sf001, capsys):
    reviews = read_table(spark, sf001, "reviews")
    plan = _plan(tx.review_term_counts(reviews), capsys)
    assert len(re.findall(r"Exchange", _tree(plan))) == 1
    assert "ReadSchema: struct<review_id:bigint,review_text:string>" in plan


def test_tasks_that_weigh_terms_do_not_grow_with_the_reviews(spark, capsys):
    # Made-up reviews.
    tokens = spark.createDataFrame([(1, ["pan", "rico"]), (2, ["pan"])], "review_id long, tokens array<string>")
    vocabulary = tx.token_vocabulary(tokens, 2)
    for n_reviews in (10 * tx.TASK_REVIEWS, 1000 * tx.TASK_REVIEWS):
        weights = tx.tfidf_weights(tx.term_counts(tokens, vocabulary, n_reviews), vocabulary)
        dealt = re.findall(r"hashpartitioning\(review_id#\d+L?, ([^)]*)\)", _plan(weights, capsys))
        assert dealt == [f"{n_reviews // tx.TASK_REVIEWS + 1}"]


def test_weights_of_all_vocabulary_sizes_shuffle_terms_once(spark, capsys):
    # Made-up reviews.
    tokens = spark.createDataFrame([(1, ["pan", "rico"]), (2, ["pan"])], "review_id long, tokens array<string>")
    vocabulary = spark.createDataFrame([("pan", 1, 1.0), ("rico", 2, 1.4)], "term string, place int, idf double")
    weights = vd.sized_weights(tokens, vocabulary, [1, 2], 2)
    assert len(re.findall(r"hashpartitioning|SinglePartition, REPARTITION", _plan(weights, capsys))) == 1
    found = {(r.review_id, r.term): (r.w0, r.w1) for r in weights.collect()}
    assert found[1, "pan"][0] == found[2, "pan"][0] == found[2, "pan"][1] == 1.0 and found[1, "rico"][0] is None


def test_lookup_tables_are_broadcast(spark, sf001, capsys):
    lines = read_table(spark, sf001, "order_lines")
    plan = _plan(dm.sales_by_zone(lines, read_table(spark, sf001, "districts")), capsys)
    assert "BroadcastHashJoin" in _tree(plan)
    assert "ReadSchema: struct<customer_id:bigint,order_id:bigint,total_amount:double,place:string>" in plan


def test_district_distinct_counts_spread_before_the_final_shuffle(spark, sf001, capsys):
    plan = _plan(geo.place_stats(read_table(spark, sf001, "order_lines")), capsys)
    tree = _tree(plan)
    assert "Expand" in tree
    # Keyed first by (place, value, group) and only then by place.
    keyed = re.search(r"hashpartitioning\(place#\d+, ([^)]*), gid#\d+", plan)
    assert keyed and "order_id" in keyed.group(1) and "customer_id" in keyed.group(1)
    assert re.search(r"hashpartitioning\(place#\d+, \d+\)", plan)
