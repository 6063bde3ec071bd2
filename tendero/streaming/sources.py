"""Streaming sources and the restart-safe upsert sink shared by the streaming jobs.

Sources are Spark's file source over Parquet: every new file in the folder is
read once, in arrival order, and the offsets are kept in the query's
checkpoint. A single stored table file can also be streamed; its folder is
then watched for files of that name only.

The sink writes each micro-batch's changed rows (``update`` output mode) into
a folder named by the batch id, replacing that folder if the batch is run
again after a failure. Reading the table takes, per key, the row of the
latest batch. Spark's checkpoint guarantees that a batch is re-run with the
same rows and the same id after a restart, so rows are neither lost nor
counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tendero.sources.sinks import nothing_written

BATCH_COLUMN = "batch_id"
# Input of one micro-batch at most, but for a single larger file: a first start works off a backlog in steps.
BATCH_BYTES = 256 << 30


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files of a folder (or one Parquet file) with a declared schema.

    A micro-batch takes new files up to ``max_files_per_trigger`` if given, else up
    to ``max_bytes_per_trigger``. No file is left out; the rest follows in later batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder, as the file system that holds it says."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``out_dir/batch_id=<id>``, replacing a rerun."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"{BATCH_COLUMN}={batch_id}"))

    return write


def start_upsert_query(
    frame: DataFrame, out_dir: str, checkpoint: str, name: str, available_now: bool = True
) -> StreamingQuery:
    """Start an ``update``-mode query whose changed rows land in per-batch folders under ``out_dir``."""
    writer = (
        frame.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_append_query(
    frame: DataFrame,
    process: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that transforms each micro-batch with ``process`` and appends it as its own folder."""
    write = batch_writer(out_dir)
    writer = (
        frame.writeStream.foreachBatch(lambda batch, batch_id: write(process(batch), batch_id))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current table of an upsert sink: per key, the row written by the latest batch."""
    try:
        stored = spark.read.parquet(out_dir)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    if not keys:
        last = stored.agg(F.max(BATCH_COLUMN)).first()[0]
        return stored.where(F.col(BATCH_COLUMN) == last).select(*cols)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return stored.withColumn("_pos", F.row_number().over(w)).where("_pos = 1").select(*cols)


def read_appended(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Every row appended by a per-batch sink."""
    try:
        stored = spark.read.parquet(out_dir)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return stored.select(*cols)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
