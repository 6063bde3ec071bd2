"""Sales forecasts and repurchase chances: stated quality bounds, and no use of later rows."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from oracle import duck
from tendero.operators.forecast import forecast_error, sales_forecast
from tendero.operators.propensity import HORIZON, ranking_quality, repurchase_propensity
from tendero.sources.tables import read_table

# Absolute error of forecasting the last three months by each district's mean of the twelve before.
YEARLY_MEAN_ERROR_SQL = """
WITH s AS (SELECT d.place, date_diff('month', o.order_date, max(o.order_date) OVER ()) AS ago, total_amount
           FROM order_lines o JOIN districts d ON lower(trim(o.place)) = lower(d.place) WHERE order_date IS NOT NULL),
m AS (SELECT d.place, ago, coalesce((SELECT sum(total_amount) FROM s WHERE s.place = d.place AND s.ago = a.ago), 0) AS sales
      FROM districts d CROSS JOIN (SELECT unnest(range(15)) AS ago) a)
SELECT sum(abs(m.sales - b.mean)) FROM m
JOIN (SELECT place, avg(sales) AS mean FROM m WHERE ago >= 3 GROUP BY place) b USING (place) WHERE ago < 3
"""


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "order_lines"), read_table(spark, sf001, "districts")


def test_forecast_error_against_the_yearly_mean(spark, sf001, tables):
    forecasts = sales_forecast(*tables)
    assert forecasts.count() == 6 * tables[1].count() == forecasts.select("place", "month").distinct().count()
    assert forecasts.where("forecast_sales is null").count() == 0
    bound = duck(sf001).sql(YEARLY_MEAN_ERROR_SQL).fetchall()[0][0]
    assert forecast_error(forecasts).first()["error"] <= 1.25 * bound


def test_forecast_ignores_the_months_it_is_judged_by(spark, tables):
    lines, districts = tables
    known = sales_forecast(lines, districts).where("actual_sales is not null")
    start = known.agg(F.min("month")).first()[0]
    recent = F.coalesce(F.col("order_date") >= F.lit(start), F.lit(False))
    changed = lines.withColumn("total_amount", F.when(recent, 7.0).otherwise(F.col("total_amount")))
    again = sales_forecast(changed, districts).where("actual_sales is not null")
    rows = [{(r.place, r.month): r.forecast_sales for r in f.collect()} for f in (known, again)]
    assert rows[0] == pytest.approx(rows[1])


def test_forecast_of_little_history(spark, tables):
    lines, districts = tables
    assert sales_forecast(lines.limit(0), districts).count() == 0
    one = lines.where("order_date is not null and place is not null").orderBy("order_date").limit(5)
    assert sales_forecast(one, districts).count() in (0, 6 * districts.count())


def test_propensity_ranks_and_sees_no_later_row(spark, tables):
    lines = tables[0]
    scored = repurchase_propensity(lines)
    rows = scored.collect()
    assert all(0 <= r.probability <= 1 for r in rows)
    latest = max(r.as_of for r in rows)
    assert {r.as_of for r in rows} == {latest, latest - HORIZON}
    assert all((r.bought_again is None) == (r.as_of == latest) for r in rows)
    orders = lines.where(F.col("order_date") <= F.lit(latest - HORIZON)).groupBy("customer_id")
    counted = orders.agg(F.count_distinct("order_id").cast("double").alias("orders"))
    earlier = scored.where("bought_again is not null")
    by_orders = earlier.join(counted, "customer_id").select("bought_again", F.col("orders").alias("probability"))
    assert ranking_quality(earlier) >= ranking_quality(by_orders) - 0.05

    # Without the rows of the last 90 days, the earlier scores are those of the new latest time.
    cut = lines.where(F.col("order_date") <= F.lit(latest - HORIZON))
    marker = cut.orderBy(F.desc("order_date")).limit(1).withColumn("order_date", F.lit(latest - HORIZON))
    again = repurchase_propensity(cut.unionByName(marker)).where("bought_again is null")
    before = {r.customer_id: r.probability for r in rows if r.as_of < latest}
    after = {r.customer_id: r.probability for r in again.collect()}
    assert after.keys() == before.keys()
    differing = [k for k in before if abs(before[k] - after[k]) > 0.02]
    assert len(differing) <= 1


def test_propensity_without_outcomes(spark, tables):
    lines = tables[0]
    assert repurchase_propensity(lines.limit(0)).count() == 0
    one = lines.where("customer_id is not null and order_date is not null").limit(1)
    assert {(r.probability, r.bought_again) for r in repurchase_propensity(one).collect()} == {(0.5, None)}
    assert HORIZON == timedelta(days=90)
