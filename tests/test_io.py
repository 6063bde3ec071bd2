"""Loading tables from splittable files and writing results whole."""

from __future__ import annotations

import os
import tempfile

import pytest

from tendero.sources import load_table, missing_columns, write_result
from tendero.sources.tables import ORDER_LINE_COLUMNS, ORDER_LINES_SCHEMA, read_table


def test_declared_schema_read(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    assert [f.name for f in lines.schema.fields] == [f.name for f in ORDER_LINES_SCHEMA.fields]
    assert missing_columns(lines, ORDER_LINE_COLUMNS) == []
    assert missing_columns(lines.drop("email", "place"), ORDER_LINE_COLUMNS) == ["email", "place"]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_then_load_round_trip(spark, sf001, fmt):
    lines = read_table(spark, sf001, "order_lines").limit(500)
    out = os.path.join(tempfile.mkdtemp(prefix="io-"), "lines")
    write_result(lines, out, fmt)
    # Writing again replaces the table instead of appending to it.
    write_result(lines, out, fmt)
    back = load_table(spark, out, fmt, ORDER_LINES_SCHEMA)
    assert back.count() == 500
    assert sorted(back.select("order_id", "product_name").collect()) == sorted(
        lines.select("order_id", "product_name").collect()
    )


def test_unreadable_input_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="io-bad-")
    with open(os.path.join(folder, "part.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")  # deliberately corrupted, made up for this test
    with pytest.raises(Exception):
        load_table(spark, folder, "parquet").count()
