"""Rule backtest and reminders on small orders made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tendero.operators.backtest import backtest_rules
from tendero.operators.products import replenishment_reminders

LINES = "customer_id long, order_id long, order_date timestamp_ntz, product_id long, product_name string, quantity long"
START = datetime(2024, 1, 1)


def test_backtest_tells_lasting_rules_from_past_ones(spark):
    rows = []
    for n in range(200):
        # Bread and jam always go together; tea and milk only at first.
        late = n >= 150
        kinds = [("pan", "jam"), ("té",) if late else ("té", "leche"), ("agua",), ("leche",) if late else ("sal",)]
        at = START + timedelta(days=n if not late else 300 + n % 50)
        rows += [(1, n, at, None, item, 1) for item in kinds[n % 4]]
    rows.append((1, 999, None, None, "pan", 1))
    found = {(r.antecedents, r.consequents): r for r in backtest_rules(spark.createDataFrame(rows, LINES)).collect()}
    assert found.keys() == {("pan", "jam"), ("jam", "pan"), ("té", "leche"), ("leche", "té")}
    assert {k for k, r in found.items() if r.holds} == {("pan", "jam"), ("jam", "pan")}
    kept, lost = found["pan", "jam"], found["té", "leche"]
    assert (kept.test_orders, kept.test_confidence) == (12, 1.0) and abs(kept.test_lift - 50 / 12) < 1e-12
    assert lost.test_orders > 0 and (lost.test_confidence, lost.test_lift) == (0.0, 0.0)


def test_backtest_without_past_orders(spark):
    one = spark.createDataFrame([(1, 1, START, None, "pan", 1)], LINES)
    assert backtest_rules(one).count() == backtest_rules(one.limit(0)).count() == 0


def test_reminders_round_half_days_up_and_ignore_returns(spark):
    bought = [(0, 1), (10, 1), (21, 1), (30, 1), (30, 2)]
    rows = [(1, n, START + timedelta(days=day), 5, "pan", units) for n, (day, units) in enumerate(bought)]
    # A purchase sent back, one without a date, and one of a product no longer sold.
    rows += [(1, 50, START + timedelta(days=90), 5, "pan", units) for units in (1, -1)]
    rows += [(1, 51, None, 5, "pan", 1), *[(1, 60 + n, START + timedelta(days=n), 6, "sal", 1) for n in range(4)]]
    rows += [(2, 70 + n, START + timedelta(days=n), 5, "pan", 1) for n in range(2)]
    rows += [(3, 80 + n, START + timedelta(days=day), 5, "pan", 1) for n, day in enumerate((0, 1, 4))]
    products = spark.createDataFrame([(5, True), (6, False)], "product_id long, active boolean")
    found = {r.customer_id: r for r in replenishment_reminders(spark.createDataFrame(rows, LINES), products).collect()}
    assert found.keys() == {1, 3}
    assert (found[1].purchase_days, found[1].interval_days, found[1].next_purchase) == (4, 10.0, date(2024, 2, 10))
    assert (found[3].interval_days, found[3].next_purchase) == (2.0, date(2024, 1, 7))
