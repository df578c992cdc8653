"""Command line: ``python -m shelfrank <job> --tables DIR --warehouse DIR [options]``.

Jobs: ``run-day`` (facts and the eight reports of one day), ``backfill`` (facts of
every valid day), ``export`` (run a day and write the delimited report files),
``audit`` (print each day's batch verdict). ``run-day`` reads landed tables or, given
``--inbox`` and ``--archive``, the files waiting there, which it then archives.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from shelfrank.plans import audits, runs
from shelfrank.plans.reports import DEFAULT_N, DEFAULT_PERIOD
from shelfrank.session import get_session


def _show(rows: DataFrame) -> None:
    """Print every row."""
    rows.show(max(1, rows.count()), truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["run-day", "backfill", "export", "audit"])
    parser.add_argument("--tables", help="folder with till_lines, price_lines and inbox_files")
    parser.add_argument("--inbox", nargs="+", default=[], help="folders of waiting sales and price files (run-day)")
    parser.add_argument("--archive", help="folder that the day's files move to after a successful run-day")
    parser.add_argument("--warehouse", help="shared folder for facts and reports (default: under spark.checkpoint.dir)")
    parser.add_argument("--day", help="business day, yyyy-MM-dd or yyyyMMdd (default: latest sales day)")
    parser.add_argument("--top", type=int, default=DEFAULT_N, help="list length N")
    parser.add_argument("--period", type=int, default=DEFAULT_PERIOD, help="trailing period P in days")
    parser.add_argument("--out", help="output folder of the delimited files (export)")
    parser.add_argument("--master", help="Spark master, for local runs")
    args = parser.parse_args(argv)
    if not args.tables and not (args.job == "run-day" and args.inbox and args.archive):
        parser.error("give --tables, or --inbox and --archive for run-day")
    if bool(args.inbox) != bool(args.archive):
        parser.error("--inbox and --archive go together")

    spark = get_session(args.master)
    if args.job == "run-day" and not args.tables:
        _show(runs.run_waiting_files(spark, args.inbox, args.archive, args.day, args.top, args.period, args.warehouse))
    elif args.job == "run-day":
        rows = runs.run_day(spark, args.tables, args.day, args.top, args.period, args.warehouse, args.inbox, args.archive)
        rows.groupBy("report").count().orderBy("report").show(truncate=False)
    elif args.job == "backfill":
        facts = runs.backfill_daily_facts(spark, args.tables, warehouse=args.warehouse)
        _show(facts.groupBy("day").count().orderBy("day"))
    elif args.job == "export":
        files = runs.export_report_files(spark, args.tables, args.day, args.top, args.period, out_dir=args.out, warehouse=args.warehouse)
        _show(files.orderBy("path"))
    else:
        _show(audits.validate_sales_batches(spark, args.tables).orderBy("day"))


if __name__ == "__main__":
    main()
