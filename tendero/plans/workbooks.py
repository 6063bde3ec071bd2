"""Workbook jobs over ``upload_files``: per-file status, ingested order lines and their KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators.overview import merge_single_rows, sales_kpis
from tendero.sources import workbooks as wb
from tendero.sources.sinks import stored, write_result
from tendero.session import fresh_work_path
from tendero.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_files")


def upload_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uploaded workbook: ok, unreadable or missing columns, with its data-row count."""
    return wb.file_status(wb.parse_workbooks(_files(spark, data_dir)))


def ingest_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of every ingestible uploaded workbook, tagged with the file path.

    The lines, every file's status and the rejected files with their reason are
    written as tables under the shared work folder.
    """
    return run_workbook_ingestion(_files(spark, data_dir), fresh_work_path(spark, "workbooks")).lines


def run_workbook_ingestion(files: DataFrame, out_dir: str) -> wb.IngestResult:
    """Ingest a workbook listing and write ``lines``, ``file_status`` and ``quarantine`` tables.

    Every table is rewritten whole, so a rerun after a failure leaves no
    partial or doubled output.
    """
    result = wb.ingest_workbooks(files)
    write_result(result.lines, f"{out_dir}/lines")
    write_result(result.status, f"{out_dir}/file_status")
    write_result(result.quarantined, f"{out_dir}/quarantine")
    return result


def workbook_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sales KPIs over the ingested workbook lines, with files and lines ingested."""
    lines = stored(wb.ingested_lines(wb.parse_workbooks(_files(spark, data_dir))), "workbook-lines")
    volume = lines.agg(
        F.count_distinct("source_path").alias("files_ingested"), F.count(F.lit(1)).alias("lines")
    )
    return merge_single_rows(sales_kpis(lines), volume)
