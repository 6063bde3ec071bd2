"""Writing result tables.

Results are always written whole: ``overwrite`` replaces the previous table, and
Spark's file committer only publishes files of a job that finished, so a run
restarted after a failure rewrites each table completely and never appends.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tendero.session import fresh_work_path


def write_result(df: DataFrame, path: str, format: str = "parquet", partitions: int | None = None) -> str:
    """Write ``df`` to ``path`` in ``format`` (parquet, csv, json, orc), replacing what was there.

    CSV gets a header row. ``partitions`` optionally coalesces small results
    into fewer files; large results keep their partitioning.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("overwrite").format(format)
    if format == "csv":
        # Keep blanks: stored spellings such as 'Pan ' must survive the round trip.
        writer = (
            writer.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    writer.save(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps reuse the files instead of computing ``df`` again. Unlike a cached
    frame, which Spark matches by plan and path, they are never taken for the
    answer of a later run over changed input.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job wrote under the shared work folder and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` gave and that nothing reads any more."""
    for table in tables:
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            remove_work(table.sparkSession, folder)


def nothing_written(error: AnalysisException) -> bool:
    """Whether a table could not be read because no run has written it yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
