"""Campaign audience and segment migration on small tables made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from math import dist

import duckdb
import numpy as np

from tendero.functions import PERSONA_NAMES
from tendero.operators import campaigns
from tendero.plans import campaigns as jobs
from tendero.sources.tables import CUSTOMER_ACCOUNTS_SCHEMA

CUSTOMERS = "customer_id long, total_spent double, order_count long, cluster int, cluster_label string"
LINES = "customer_id long, order_id long, order_date timestamp_ntz, category string, total_amount double"
LAST = datetime(2025, 6, 30, 12)


def test_only_reachable_customers_who_agreed(spark):
    customers = [(n, 900.0, 9, 0, "Segmento 0") for n in range(8)] + [(8, 10.0, 1, 1, "Segmento 1"), (9, None, 1, None, None)]
    versions = [(0, "a@x", True, 1), (0, "a@x", True, 1), (1, "a@x", True, 1), (2, "b@x", True, 1), (2, None, True, 2)]
    versions += [(3, "c@x", True, 1), (3, "c@x", None, 2), (4, " \t", True, 1), (5, "", True, 1), (6, "d@x", False, 1)]
    versions += [(6, " D@x ", True, 2), (8, "e@x", True, 1), (9, "f@x", True, 1), (77, "g@x", True, 1), (None, "h@x", True, 1)]
    log = [(c, email, "Norte", LAST, 1990, opted, LAST + timedelta(days=v)) for c, email, opted, v in versions]
    found = campaigns.campaign_audience(
        spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(log, CUSTOMER_ACCOUNTS_SCHEMA)
    ).collect()
    vip, _, occasional = PERSONA_NAMES
    assert {(r.customer_id, r.email, r.persona) for r in found} == {
        (0, "a@x", vip), (1, "a@x", vip), (6, " D@x ", vip), (8, "e@x", occasional)
    }
    assert len(found) == 4 and len({(r.persona, r.strategy) for r in found}) == 2


def test_customers_move_between_segments(spark):
    rows = []

    def buys(customer, days_ago, orders, amount):
        at = LAST - timedelta(days=days_ago)
        rows.extend((customer, 1000 * customer + days_ago + n, at, f"c{n % 3}", amount + customer) for n in range(orders))

    for customer in range(30):
        kind = customer % 3
        buys(customer, 400, (1, 4, 12)[kind], (5.0, 80.0, 900.0)[kind])
        # The first ten customers of the later year buy like the next kind.
        kind = (kind + 1) % 3 if customer < 10 else kind
        buys(customer, 100, (1, 4, 12)[kind], (5.0, 80.0, 900.0)[kind])
    buys(50, 365, 1, 5.0)
    buys(51, 364, 1, 5.0)
    buys(52, 730, 1, 5.0)
    rows += [(53, 1, None, "c0", 3.0), (None, 2, LAST, "c0", 3.0), (54, 3, LAST, "c0", None)]
    found = {r.customer_id: r for r in campaigns.segment_migration(spark.createDataFrame(rows, LINES)).collect()}
    assert found.keys() == {*range(30), 50, 51, 54}
    segment = {kind: found[kind].cluster_before for kind in range(3)}
    assert set(segment.values()) == {0, 1, 2}
    for customer in range(30):
        later = (customer + 1) % 3 if customer < 10 else customer % 3
        assert (found[customer].cluster_before, found[customer].cluster_after) == (segment[customer % 3], segment[later])
    assert tuple(found[50])[1:] == (segment[0], None, 55.0, None) and tuple(found[51])[1:] == (None, segment[0], None, 56.0)
    assert tuple(found[54])[1:] == (None, None, None, 0.0)
    assert campaigns.segment_migration(spark.createDataFrame([], LINES)).count() == 0


def test_migration_matches_plain_search(spark, sf001):
    found = jobs.segment_migration(spark, sf001).collect()
    rows = duckdb.sql(f"""
        WITH l AS (SELECT *, (SELECT max(order_date) FROM '{sf001}/order_lines.parquet') AS t
                   FROM '{sf001}/order_lines.parquet' WHERE customer_id IS NOT NULL)
        SELECT order_date > t - INTERVAL 365 DAY AS later, customer_id, coalesce(sum(total_amount), 0)::DOUBLE,
               avg(total_amount), count(DISTINCT order_id), count(DISTINCT category)
        FROM l WHERE order_date > t - INTERVAL 730 DAY GROUP BY ALL""").fetchall()
    years = defaultdict(dict)
    for later, customer, *features in rows:
        years[later][customer] = features
    assert {r.customer_id for r in found} == years[False].keys() | years[True].keys()
    known = {c: f for c, f in years[False].items() if None not in f}
    mean, sd = np.mean(list(known.values()), axis=0), np.std(list(known.values()), axis=0)
    before = {r.customer_id: r.cluster_before for r in found if r.cluster_before is not None}
    assert before.keys() == known.keys()
    centres = {
        k: np.mean([(np.array(known[c]) - mean) / sd for c in known if before[c] == k], axis=0) for k in set(before.values())
    }
    for r in found:
        later = years[True].get(r.customer_id)
        if later is None or None in later:
            assert r.cluster_after is None
            continue
        assert abs(r.spent_after - later[0]) < 1e-6
        distances = {k: dist((np.array(later, float) - mean) / sd, centre) for k, centre in centres.items()}
        assert distances[r.cluster_after] <= min(distances.values()) + 1e-9


def test_audience_of_the_shop(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        found = jobs.campaign_audience(spark, folder).collect()
        table = os.path.join(folder, "customer_accounts.parquet")
        current = duckdb.sql(f"""SELECT customer_id, arg_max(struct_pack(e := email, o := marketing_opt_in), updated_at) AS v
                                 FROM '{table}' GROUP BY customer_id""").fetchall()
        agreed = {c: v["e"] for c, v in current if v["o"] and v["e"] and v["e"].strip()}
        buyers = duckdb.sql(f"""SELECT customer_id FROM '{folder}/order_lines.parquet' WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(total_amount) > 0""").fetchall()
        assert {r.customer_id: r.email for r in found} == {c: agreed[c] for (c,) in buyers if c in agreed}
        assert len({(r.cluster_label, r.persona, r.strategy) for r in found}) == len({r.cluster_label for r in found})
