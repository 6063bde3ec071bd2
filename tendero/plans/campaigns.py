"""Campaign jobs over ``order_lines`` and ``customer_accounts``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import campaigns as cp
from tendero.plans.segments import customer_segmentation
from tendero.session import fresh_work_path
from tendero.sources.sinks import stored, write_result
from tendero.sources.tables import read_table


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer who agreed to marketing and can be reached, with persona and recommended campaign.

    The table is written to the shared work folder and read back.
    """
    customers = customer_segmentation(spark, data_dir)
    return stored(cp.campaign_audience(customers, read_table(spark, data_dir, "customer_accounts")), "campaign-audience")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment and spending in the last year and the year before.

    Written under the shared work folder, as are the customers per pair of segments.
    """
    out_dir = fresh_work_path(spark, "segment-migration")
    moved = os.path.join(out_dir, "customers")
    write_result(cp.segment_migration(read_table(spark, data_dir, "order_lines")), moved)
    migration = spark.read.parquet(moved)
    write_result(cp.migration_counts(migration), os.path.join(out_dir, "segment_counts"))
    return migration
