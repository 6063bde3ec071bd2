"""Turning a folder of uploaded sales workbooks into one order-line table.

The listing (path, modification time, length, content) comes from Spark's
``binaryFile`` source or from a table with the same columns. Files are spread
over tasks by a hash of their path and each task parses its own files with
``mapInPandas``; a workbook is never split, and no file passes through the
driver. One parse yields both the per-file status (ok, unreadable, missing
columns) and the order lines, so a job that needs both parses each file once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.sources.tables import ORDER_LINE_COLUMNS
from tendero.sources.xlsx import UnreadableWorkbook, read_first_sheet, serial_to_timestamp, to_float, to_int, to_text
from tendero.sources.sinks import stored

ID_COLUMNS = ("customer_id", "order_id", "product_id", "quantity")
MONEY_COLUMNS = ("price", "total_amount")
TEXT_COLUMNS = ("product_name", "category", "place", "email")
ROWS_PER_BATCH = 20000
BYTES_PER_PARTITION = 64 * 1024 * 1024

LINE_COLUMNS = ("source_path",) + ORDER_LINE_COLUMNS

_PARSED_SCHEMA = (
    "kind string, source_path string, status string, reason string, missing_columns array<string>, "
    "data_rows bigint, customer_id bigint, order_id bigint, order_date timestamp_ntz, product_id bigint, "
    "product_name string, category string, price double, quantity bigint, total_amount double, "
    "place string, email string"
)
_FIELDS = [f.strip().split(" ")[0] for f in _PARSED_SCHEMA.split(", ")]


def read_workbook_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """List a folder of workbooks as ``path, modification_time, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            "path",
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
            "length",
            "content",
        )
    )


def _status_frame(path: str, status: str, reason: str | None, missing: list[str], data_rows: int | None) -> pd.DataFrame:
    row = {f: None for f in _FIELDS}
    row.update(kind="status", source_path=path, status=status, reason=reason, missing_columns=missing, data_rows=data_rows)
    return pd.DataFrame([row], columns=_FIELDS)


def _line_frames(path: str, names: list[str], rows: list[dict[int, object]]) -> Iterator[pd.DataFrame]:
    where = {c: names.index(c) for c in ORDER_LINE_COLUMNS}
    for start in range(0, len(rows), ROWS_PER_BATCH):
        chunk = rows[start : start + ROWS_PER_BATCH]
        data: dict[str, object] = {f: [None] * len(chunk) for f in _FIELDS}
        data["kind"] = ["row"] * len(chunk)
        data["source_path"] = [path] * len(chunk)
        for c in ID_COLUMNS:
            data[c] = pd.array([to_int(r.get(where[c])) for r in chunk], dtype="Int64")
        for c in MONEY_COLUMNS:
            data[c] = pd.array([to_float(r.get(where[c])) for r in chunk], dtype="Float64")
        for c in TEXT_COLUMNS:
            data[c] = [to_text(r.get(where[c])) for r in chunk]
        dates = [serial_to_timestamp(r.get(where["order_date"])) for r in chunk]
        data["order_date"] = pd.Series(dates, dtype="datetime64[us]")
        data["data_rows"] = pd.array([None] * len(chunk), dtype="Int64")
        yield pd.DataFrame(data, columns=_FIELDS)


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                names, rows = read_first_sheet(bytes(content))
            except UnreadableWorkbook as exc:
                yield _status_frame(path, "unreadable", str(exc), [], None)
                continue
            missing = sorted(c for c in ORDER_LINE_COLUMNS if c not in names)
            if missing:
                reason = "missing required columns: " + ", ".join(missing)
                yield _status_frame(path, "missing_columns", reason, missing, len(rows))
                continue
            yield _status_frame(path, "ok", None, [], len(rows))
            yield from _line_frames(path, names, rows)


def _ship_parser_by_value() -> None:
    """Send the parser's code with the task, so executors need not have this package installed."""
    import sys

    from pyspark import cloudpickle

    for name in ("tendero.sources.xlsx", __name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse every workbook of a listing; status rows (``kind='status'``) and line rows (``kind='row'``).

    The listing is redistributed by path so that files are parsed in parallel
    across tasks. The partition count follows the total file size (read from
    the listing's ``length`` column only), so each task, and each Arrow batch
    it receives, holds about ``BYTES_PER_PARTITION`` of workbook content.
    """
    _ship_parser_by_value()
    spark = files.sparkSession
    total = files.agg(F.sum(F.col("length"))).first()[0] or 0
    slots = max(1, spark.sparkContext.defaultParallelism * 2, math.ceil(total / BYTES_PER_PARTITION))
    spread = files.select("path", "content").repartition(slots, "path")
    return spread.mapInPandas(_parse_files, _PARSED_SCHEMA)


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file: ``path``, ``status``, sorted ``missing_columns`` and ``data_rows`` (null if unreadable)."""
    return parsed.where(F.col("kind") == "status").select(
        F.col("source_path").alias("path"), "status", "missing_columns", "data_rows"
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files that could not be ingested, with the reason."""
    return parsed.where((F.col("kind") == "status") & (F.col("status") != "ok")).select(
        F.col("source_path").alias("path"), "status", "reason"
    )


def ingested_lines(parsed: DataFrame) -> DataFrame:
    """The order lines of every ingestible workbook, with their ``source_path``."""
    return parsed.where(F.col("kind") == "row").select(*LINE_COLUMNS)


@dataclass
class IngestResult:
    """Lines, per-file status and quarantined files of one ingestion run."""

    lines: DataFrame
    status: DataFrame
    quarantined: DataFrame


def ingest_workbooks(files: DataFrame) -> IngestResult:
    """Parse a workbook listing once and split it into lines, statuses and quarantined files."""
    parsed = stored(parse_workbooks(files), "parsed-workbooks")
    return IngestResult(ingested_lines(parsed), file_status(parsed), quarantine(parsed))
