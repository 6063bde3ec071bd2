"""Runs over changed, moved or damaged input in one session."""

from __future__ import annotations

import io
import math
import os
import shutil
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tendero.operators import overview as ov
from tendero.operators import segments as sg
from tendero.plans import baskets, segments, sentiment
from tendero.sources import xlsx
from tendero.streaming.sources import parquet_stream


def test_second_run_sees_replaced_files(spark, sf001, sf0001, tmp_path):
    for name in ("order_lines", "reviews"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    jobs = (baskets.basket_size_distribution, segments.segment_profiles, sentiment.sentiment_accuracy)
    for job in jobs:
        job(spark, str(tmp_path)).collect()
    for name in ("order_lines", "reviews"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    orders = spark.read.parquet(f"{sf001}/order_lines.parquet").where("order_id is not null")
    counted = baskets.basket_size_distribution(spark, str(tmp_path))
    assert counted.agg(F.sum("orders")).first()[0] == orders.select("order_id").distinct().count()
    again = sentiment.sentiment_accuracy(spark, str(tmp_path)).collect()
    assert again == sentiment.sentiment_accuracy(spark, sf001).collect()


@pytest.mark.parametrize("customers", [1, 2])
def test_fewer_customers_than_segments(spark, customers):
    # Made-up customers.
    rows = [(n, 10.0 * n, 5.0, n, 1) for n in range(1, customers + 1)]
    features = spark.createDataFrame(rows, "customer_id long, total_spent double, avg_spent double, order_count long, unique_categories long")
    found = sg.segment_customers(features).customers.collect()
    assert len({row.cluster for row in found}) == customers


def test_preview_of_a_path_with_a_blank(spark, tmp_path):
    path = str(tmp_path / "my table")
    spark.range(20).coalesce(1).write.parquet(path)
    assert [row.id for row in ov.preview(spark, path, 5).collect()] == [0, 1, 2, 3, 4]


def test_stream_over_a_folder_given_by_uri(spark, tmp_path):
    path = f"file://{tmp_path}/lines.parquet"
    spark.range(7).write.parquet(path)
    stream = parquet_stream(spark, path, spark.range(1).schema)
    out, marks = f"{tmp_path}/out", f"{tmp_path}/marks"
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", marks).start(out).awaitTermination(60)
    assert spark.read.parquet(out).count() == 7


def test_odd_dates_and_damaged_files():
    # Deliberately odd dates and a deliberately corrupted workbook.
    assert xlsx.serial_to_timestamp(500000).year == 3268
    assert xlsx.serial_to_timestamp(1e12) is None
    assert xlsx.serial_to_timestamp(math.nan) is None
    assert xlsx.serial_to_timestamp("2024-03-01T10:00:00") == datetime(2024, 3, 1, 10)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", os.urandom(50).hex() * 40)
    for at in range(40, 100, 7):
        damaged = bytearray(held.getvalue())
        damaged[at] ^= 0xFF
        with pytest.raises(xlsx.UnreadableWorkbook):
            xlsx.read_first_sheet(bytes(damaged))
