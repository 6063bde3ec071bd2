"""Command line: run the whole analysis, one job, a workbook ingestion or an account-log merge.

Examples::

    spark-submit --py-files tendero.zip tendero/__main__.py full-run /data/shop /data/results
    python -m tendero job plans.geography.geography_report /data/shop --out /data/results/scorecard
    python -m tendero ingest-workbooks /landing/uploads /data/results/workbooks
    python -m tendero upsert-accounts /data/shop/customer_accounts.parquet /data/tables/customers
"""

from __future__ import annotations

import argparse
import importlib
import logging

from tendero.session import build_session
from tendero.sources.sinks import write_result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tendero", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    full = sub.add_parser("full-run", help="validate inputs, run the five analyses and write their tables")
    full.add_argument("data_dir")
    full.add_argument("out_dir")

    job = sub.add_parser(
        "job", help="run one job of (spark, data_dir), e.g. plans.overview.sales_kpis or streaming.sales.streaming_place_sales"
    )
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("--out", default=None, help="write the result here instead of showing it")
    job.add_argument("--format", default="parquet")

    wbk = sub.add_parser("ingest-workbooks", help="turn a folder of .xlsx uploads into an order-line table")
    wbk.add_argument("folder")
    wbk.add_argument("out_dir")

    acc = sub.add_parser("upsert-accounts", help="apply an account change log to the customer table")
    acc.add_argument("log_path")
    acc.add_argument("table_dir")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(master=args.master)

    if args.command == "full-run":
        from tendero.plans.full_run import run_full_analysis
        from tendero.sources.tables import read_table

        run = run_full_analysis(
            read_table(spark, args.data_dir, "order_lines"), read_table(spark, args.data_dir, "reviews"), args.out_dir
        )
        run.overview.show(truncate=False)
        run.exports.show(truncate=False)
    elif args.command == "job":
        module_name, func_name = args.name.rsplit(".", 1)
        func = getattr(importlib.import_module(f"tendero.{module_name}"), func_name)
        df = func(spark, args.data_dir)
        if args.out:
            write_result(df, args.out, args.format)
        else:
            df.show(50, truncate=False)
    elif args.command == "ingest-workbooks":
        from tendero.plans.workbooks import run_workbook_ingestion
        from tendero.sources.workbooks import read_workbook_folder

        result = run_workbook_ingestion(read_workbook_folder(spark, args.folder), args.out_dir)
        result.status.show(truncate=False)
    elif args.command == "upsert-accounts":
        from tendero.plans.accounts import upsert_account_log

        upsert_account_log(spark, spark.read.parquet(args.log_path), args.table_dir).show(5)
    spark.stop()


if __name__ == "__main__":
    main()
