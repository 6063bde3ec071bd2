"""Monthly sales per delivery district, and their forecast for the coming months.

A district's months are one short series, whatever the number of its lines. Several
simple models forecast past months of every district from the months before; the one
with the least total error is used for all districts, since a single district's
months are too few to choose by.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions import match_key, sum_or_zero
from tendero.sources.sinks import stored

AHEAD = 3
YEAR = 12
# Past forecasts that the models are compared by, each from one month later than the one before.
TRIALS = 6
# How fast a smoothed level follows new months; None is the plain mean of the last twelve.
SPEEDS = (None, 0.1, 0.2, 0.35, 0.5)
# How much of the usual difference between the months of a year is added.
SEASONS = (0.0, 0.5, 1.0)
MODELS = [(speed, season) for speed in SPEEDS for season in SEASONS]


def monthly_sales(order_lines: DataFrame, districts: DataFrame) -> DataFrame:
    """``(place, month, sales)`` for the months with lines; ``month`` counts from year 0.

    A line belongs to the district whose name equals its place but for case and outer
    white space. Lines of unknown districts or without a date are left out.
    """
    dated = order_lines.where(F.col("order_date").isNotNull() & F.col("place").isNotNull())
    month = (F.year("order_date") * YEAR + F.month("order_date") - 1).alias("month")
    # Summed by stored spelling first, so that only a few rows are matched.
    spelled = dated.groupBy(F.col("place").alias("spelled"), month).agg(sum_or_zero("total_amount").alias("sales"))
    known = districts.select("place", match_key(F.col("place")).alias("key"))
    return (
        spelled.join(known, match_key(F.col("spelled")) == F.col("key"))
        .groupBy("place", "month")
        .agg(F.sum("sales").alias("sales"))
    )


def sales_forecast(order_lines: DataFrame, districts: DataFrame) -> DataFrame:
    """``(place, month, forecast_sales, actual_sales)`` of every district for six months.

    The last three months with sales are forecast from the months before them, to
    show how good the forecast is; ``actual_sales`` is null for the three months to
    come. Without any dated line of a known district the result is empty.
    """
    sales = stored(monthly_sales(order_lines, districts), "monthly-sales")
    first, last = sales.agg(F.min("month"), F.max("month")).first()
    schema = "place string, month date, forecast_sales double, actual_sales double"
    if last is None:
        return order_lines.sparkSession.createDataFrame([], schema)
    first = min(first, last - AHEAD + 1)
    # Months that each forecast may see: all but the last three, and all.
    cuts = [(False, last - first + 1 - AHEAD), (True, last - first + 1)]
    series = districts.select("place").join(sales, "place", "left").select("place", "month", "sales")

    def errors(months: pd.DataFrame) -> pd.DataFrame:
        values = _series(months, first, last)
        return pd.DataFrame([(a, n, trial_error(values[:end], n)) for a, end in cuts for n in range(len(MODELS))])

    def forecasts(months: pd.DataFrame) -> pd.DataFrame:
        values = _series(months, first, last)
        rows = []
        for ahead, end in cuts:
            for step, value in enumerate(forecast(values[:end], *MODELS[best[ahead]])):
                at = end + step
                month = date((first + at) // YEAR, (first + at) % YEAR + 1, 1)
                rows.append((months["place"].iloc[0], month, value, values[at] if at < len(values) else None))
        return pd.DataFrame(rows, columns=["place", "month", "forecast_sales", "actual_sales"])

    tried = series.groupBy("place").applyInPandas(errors, "ahead boolean, model int, error double")
    totals = tried.groupBy("ahead", "model").agg(F.sum("error").alias("error")).orderBy("error", "model").toPandas()
    best = totals.groupby("ahead")["model"].first().to_dict()
    return series.groupBy("place").applyInPandas(forecasts, schema)


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: total absolute error over the months already known, and its share of their sales."""
    known = forecasts.where(F.col("actual_sales").isNotNull())
    error, sales = F.sum(F.abs(F.col("forecast_sales") - F.col("actual_sales"))), F.sum("actual_sales")
    return known.agg(error.alias("error"), sales.alias("sales"), F.try_divide(error, sales).alias("share"))


def forecast(history: np.ndarray, speed: float | None, season: float) -> np.ndarray:
    """The next three months after ``history`` by one model; zeros without history."""
    if not len(history):
        return np.zeros(AHEAD)
    usual = _seasons(history) * season
    months = np.arange(len(history))
    level_of = history - usual[months % YEAR]
    if speed is None:
        level = level_of[-YEAR:].mean()
    else:
        level = level_of[:YEAR].mean()
        for value in level_of[YEAR:] if len(history) > YEAR else []:
            level += speed * (value - level)
    return level + usual[(len(history) + np.arange(AHEAD)) % YEAR]


def trial_error(history: np.ndarray, model: int) -> float:
    """Total absolute error of a model's forecasts of the last months of ``history``."""
    ends = range(max(len(history) - AHEAD - TRIALS + 1, YEAR), len(history) - AHEAD + 1)
    return float(sum(np.abs(forecast(history[:e], *MODELS[model]) - history[e : e + AHEAD]).sum() for e in ends))


def _seasons(history: np.ndarray) -> np.ndarray:
    """Usual difference of each month of the year from its year's mean; zeros before two full years."""
    years = len(history) // YEAR
    if years < 2:
        return np.zeros(YEAR)
    whole = history[-years * YEAR :].reshape(years, YEAR)
    return np.roll((whole - whole.mean(axis=1, keepdims=True)).mean(axis=0), len(history) % YEAR)


def _series(months: pd.DataFrame, first: int, last: int) -> np.ndarray:
    values = np.zeros(last - first + 1)
    sold = months.dropna(subset=["month"])
    values[sold["month"].to_numpy(np.int64) - first] = sold["sales"]
    return values
