"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.session import fresh_work_path
from tendero.sources.sinks import remove_work
from tendero.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One corpus table, stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first form of it with underscores behind that no column of ``df`` has."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and later stages plan with the real size of the data.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` gave and that nothing reads any more."""
    for table in tables:
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            remove_work(table.sparkSession, folder)
