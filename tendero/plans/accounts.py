"""Account jobs over ``customer_accounts``: the current customer table, and accounts as they were at purchase."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tendero.operators import accounts as ac
from tendero.operators.identities import identity_map
from tendero.session import fresh_work_path
from tendero.sources.sinks import nothing_written, stored, write_result
from tendero.sources.tables import read_table


def customer_accounts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer account, with its number of versions.

    The log is upserted into a customer table under the shared work folder.
    """
    log = read_table(spark, data_dir, "customer_accounts")
    return upsert_account_log(spark, log, fresh_work_path(spark, "customers"))


CUSTOMER_ACCOUNTS_LATEST_SQL = """
SELECT customer_id, email, place, signup_at, birth_year, marketing_opt_in, updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email, place, birth_year) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY customer_id) AS versions
  FROM customer_accounts WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""


def orders_with_account_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer order with the account data (district, e-mail, consent) as they were when it was placed."""
    lines, log = (read_table(spark, data_dir, name) for name in ("order_lines", "customer_accounts"))
    return ac.orders_with_account(lines, log)


ORDERS_WITH_ACCOUNT_AT_PURCHASE_SQL = """
WITH orders AS (SELECT order_id, customer_id, min(order_date) AS order_date,
                       coalesce(sum(total_amount), 0)::DOUBLE AS order_total
                FROM order_lines WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY order_id, customer_id),
versions AS (SELECT DISTINCT * FROM customer_accounts),
chosen AS (SELECT o.order_id, o.customer_id, max(v.updated_at) AS updated_at
           FROM orders o JOIN versions v ON v.customer_id = o.customer_id AND v.updated_at <= o.order_date
           GROUP BY o.order_id, o.customer_id)
SELECT o.order_id, o.customer_id, o.order_date, o.order_total, v.updated_at AS account_updated_at,
       v.place AS home_place, v.email, v.marketing_opt_in
FROM orders o
LEFT JOIN chosen c ON c.order_id = o.order_id AND c.customer_id = o.customer_id
LEFT JOIN versions v ON v.customer_id = c.customer_id AND v.updated_at = c.updated_at
"""


def customer_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every customer number and e-mail address of orders and accounts.

    The table is written to the shared work folder and read back.
    """
    lines, log = (read_table(spark, data_dir, name) for name in ("order_lines", "customer_accounts"))
    return stored(identity_map(lines, log), "identity-map")


def upsert_account_log(spark: SparkSession, log: DataFrame, table_dir: str) -> DataFrame:
    """Apply a batch of the account log to the customer table kept in ``table_dir``.

    ``table_dir/versions`` is an append-only set of account versions, one
    folder per applied batch holding only versions not stored before; the
    current table is the latest version per account over all of them and is
    rewritten whole into ``table_dir/current``. A batch whose write was
    interrupted leaves no committed files, and replaying a log that was
    already applied adds nothing, so the result is the same.
    """
    versions_path = os.path.join(table_dir, "versions")
    incoming = ac.merge_account_log(None, log)
    known = _read_if_present(spark, versions_path)
    if known is not None:
        incoming = incoming.join(known.select("customer_id", "updated_at"), ["customer_id", "updated_at"], "left_anti")
    if not incoming.isEmpty():
        write_result(incoming, os.path.join(versions_path, f"batch={uuid.uuid4().hex}"))
    current = ac.latest_accounts(spark.read.parquet(versions_path))
    write_result(current, os.path.join(table_dir, "current"))
    return spark.read.parquet(os.path.join(table_dir, "current"))


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
