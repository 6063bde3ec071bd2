"""Jobs that look ahead: district sales of the coming months and customers' next purchases.

Both prove themselves on the last months of ``order_lines``, which they forecast
from the rows before them, and log how well that went.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tendero.operators import forecast as fc
from tendero.operators import propensity as pp
from tendero.sources.sinks import stored
from tendero.sources.tables import read_table

log = logging.getLogger(__name__)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of every district: three months forecast and known, and three to come.

    The table is written to the shared work folder and read back.
    """
    lines, districts = (read_table(spark, data_dir, name) for name in ("order_lines", "districts"))
    forecasts = stored(fc.sales_forecast(lines, districts), "sales-forecast")
    for row in fc.forecast_error(forecasts).collect():
        log.info("forecast of the last months: %s", row.asDict())
    return forecasts


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to order again within 90 days, now and 90 days ago with the outcome."""
    scored = stored(pp.repurchase_propensity(read_table(spark, data_dir, "order_lines")), "propensity")
    log.info("ranking quality of the earlier scores: %s", pp.ranking_quality(scored))
    return scored
