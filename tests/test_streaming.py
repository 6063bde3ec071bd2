"""Streaming jobs: results equal the batch answer, and a restart neither loses nor double-counts rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows, rows_of_spark
from tendero.operators import overview as ov
from tendero.operators import sentiment as st
from tendero.plans import geography
from tendero.sources.tables import ORDER_LINES_SCHEMA, REVIEWS_SCHEMA, read_table
from tendero.streaming import review_orders as ro
from tendero.streaming import reviews as sr
from tendero.streaming import sales as ss
from tendero.streaming.sources import parquet_stream, run_to_end, start_upsert_query


def _split(src_file: str, parts: int):
    """The table cut into ``parts`` consecutive slices, in stored order, with their file names."""
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    return [(f"part-{i:03d}.parquet", table.slice(i * step, step)) for i in range(parts)]


@pytest.fixture()
def staged(sf001):
    """Order lines cut into four slices that arrive one file at a time in a watched folder."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    watched = os.path.join(root, "watched")
    os.makedirs(watched)
    return root, watched, _split(os.path.join(sf001, "order_lines.parquet"), 4)


def _arrive(slices, watched):
    for name, table in slices:
        pq.write_table(table, os.path.join(watched, name))


def test_place_sales_resume_after_restart(spark, sf001, staged):
    root, watched, files = staged
    work = os.path.join(root, "work")
    _arrive(files[:2], watched)
    run_to_end(ss.start_place_sales(parquet_stream(spark, watched, ORDER_LINES_SCHEMA, 1), work))
    _arrive(files[2:], watched)
    run_to_end(ss.start_place_sales(parquet_stream(spark, watched, ORDER_LINES_SCHEMA, 1), work))
    # A third start with nothing new must not count anything twice.
    run_to_end(ss.start_place_sales(parquet_stream(spark, watched, ORDER_LINES_SCHEMA, 1), work))
    got = rows_of_spark(ss.read_place_sales(spark, work))
    lines = read_table(spark, sf001, "order_lines")
    expected = rows_of_spark(
        geography.geo.place_stats(lines).select("place", "total_sales", "total_orders", "unique_customers")
    )
    assert_same_rows(got, expected, ["place"])


def test_sales_kpis_and_daily_sales_resume_after_restart(spark, sf001, staged):
    root, watched, files = staged
    work = os.path.join(root, "work")
    for batch in (files[:1], files[1:3], files[3:]):
        _arrive(batch, watched)
        stream = parquet_stream(spark, watched, ORDER_LINES_SCHEMA, 1)
        run_to_end(ss.start_sales_kpis(stream, work) + ss.start_daily_sales(stream, work))
    lines = read_table(spark, sf001, "order_lines")
    assert_same_rows(rows_of_spark(ss.read_sales_kpis(spark, work)), rows_of_spark(ov.sales_kpis(lines)), None)
    daily = rows_of_spark(ss.read_daily_sales(spark, work))
    total_lines = lines.where("order_date IS NOT NULL AND place IS NOT NULL").count()
    assert sum(r["lines"] for r in daily) == total_lines
    assert len({(r["day"], r["place"]) for r in daily}) == len(daily)


def test_review_scoring_scores_each_review_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="score-test-")
    watched = os.path.join(root, "watched")
    os.makedirs(watched)
    files = _split(os.path.join(sf001, "reviews.parquet"), 3)
    reviews = read_table(spark, sf001, "reviews")
    run = st.train_sentiment(reviews)
    model = sr.FrozenModel(run.model)
    work = os.path.join(root, "work")
    for batch in (files[:2], files[2:]):
        _arrive(batch, watched)
        run_to_end(sr.start_review_scoring(parquet_stream(spark, watched, REVIEWS_SCHEMA, 1), model, work))
    got = {r["review_id"]: r for r in sr.read_review_scores(spark, work).collect()}
    assert len(got) == reviews.count()
    expected = {r["review_id"]: r["predicted_sentiment"] for r in run.predictions().collect()}
    assert {k: v["predicted_sentiment"] for k, v in got.items()} == expected
    assert all(0.0 < v["probability"] <= 1.0 for v in got.values())


def test_reviews_follow_their_orders_in_any_order_of_arrival(spark, sf001, tmp_path):
    folders = {name: str(tmp_path / name) for name in ("reviews", "order_lines")}
    files = {name: _split(os.path.join(sf001, f"{name}.parquet"), 3) for name in folders}
    work = str(tmp_path / "work")
    expected = {r.review_id: r for r in ro.streaming_reviews_with_orders(spark, sf001).collect()}

    def arrive_and_run(name: str, slices) -> dict:
        _arrive(slices, folders[name])
        streams = [
            parquet_stream(spark, folders[n], schema, 1)
            for n, schema in (("reviews", REVIEWS_SCHEMA), ("order_lines", ORDER_LINES_SCHEMA))
        ]
        run_to_end(ro.start_reviews_with_orders(*streams, work))
        rows = ro.read_reviews_with_orders(spark, work).collect()
        assert len({r.review_id for r in rows}) == len(rows)
        return {r.review_id: r for r in rows}

    for folder in folders.values():
        os.makedirs(folder)
    first = arrive_and_run("reviews", files["reviews"][:2])
    assert len(first) == sum(table.num_rows for _, table in files["reviews"][:2])
    assert all(r.lines == 0 and r.order_total is None for r in first.values())
    shown = arrive_and_run("order_lines", files["order_lines"][:2])
    assert 0 < sum(r.lines for r in shown.values()) < sum(expected[k].lines for k in shown)
    arrive_and_run("order_lines", files["order_lines"][2:])
    last = arrive_and_run("reviews", files["reviews"][2:])
    assert {k: (r.order_id, r.rating, r.lines) for k, r in last.items()} == {
        k: (r.order_id, r.rating, r.lines) for k, r in expected.items()
    }
    assert all(r.order_total == pytest.approx(expected[k].order_total) for k, r in last.items())


def test_backlog_is_worked_off_in_steps(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(30).repartition(3).write.parquet(source)
    stream = parquet_stream(spark, source, spark.range(1).schema, max_bytes_per_trigger=1)
    start_upsert_query(stream, out, str(tmp_path / "marks"), "backlog").awaitTermination(60)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.id for r in rows) == list(range(30)) and len({r.batch_id for r in rows}) == 3
