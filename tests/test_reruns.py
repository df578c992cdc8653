"""Reruns and limits: nothing of an earlier run stays, and no day count changes a result."""

import datetime as dt

from pyspark.sql import functions as F

from shelfrank.operators.facts import price_listings
from shelfrank.plans.inputs import Inputs
from shelfrank.plans.runs import DailyRun
from shelfrank.schemas import FACTS, PRICE_LINE, SALES_LINE
from shelfrank.sinks.report_files import write_report_files
from shelfrank.sinks.tables import FactTable, ReportFolders

DAY = dt.date(2024, 3, 24)


def test_day_without_facts_loses_its_older_ones(spark, tmp_path):
    table = FactTable(spark, str(tmp_path / "facts"))
    one = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FACTS]).withColumn("day", F.lit(DAY))
    other = one.withColumn("day", F.lit(DAY - dt.timedelta(1)))
    table.write_days(one.unionAll(other), [DAY, DAY - dt.timedelta(1)])
    table.write_days(other, [DAY, DAY - dt.timedelta(1)])
    assert [table.read([d]).count() for d in (DAY, DAY - dt.timedelta(1))] == [0, 1]


def test_misnamed_price_file_is_left_out_for_any_number_of_days(spark):
    # Both files are made up; the second lacks the underscore before its day.
    rows = [("reference_prod-s1_20240324.data", "p", "1.00"), ("reference_prod-s_1X20240324.data", "p", "9.00")]
    lines = spark.createDataFrame(rows, "src_file string, product_id string, price string")
    for days in (1, 40):
        found = price_listings(lines, [DAY - dt.timedelta(k) for k in range(days)]).collect()
        assert [str(r.price) for r in found] == ["1.00"]


def test_backfill_follows_a_day_that_turns_bad_and_is_repaired(spark, tmp_path):
    prices = spark.createDataFrame([("reference_prod-north_20240324.data", "tea", "2.50")], PRICE_LINE)
    inbox = spark.createDataFrame([], "file_name string")

    def run(*receipt_days):
        lines = [("r", f"{d}T090000+0100", "north", "tea", 1, "transactions_20240324.data") for d in receipt_days]
        job = DailyRun(spark, str(tmp_path), Inputs(spark.createDataFrame(lines, SALES_LINE), prices, inbox))
        job.backfill_facts()
        return [r.qty for r in job.facts.read().collect()], [r.verdict for r in job.rejected.read().collect()], job.stored_days([DAY])

    assert run("20240324") == ([1], [], [DAY])
    assert run("20240324", "20240323") == ([], ["several_days"], [])
    assert run("20240324", "20240324") == ([2], [], [DAY])


def _report(spark, *stores):
    rows = [(1, "tea", 1, 5, None, "daily_store_qty", x) for x in stores]
    return spark.createDataFrame(rows, ReportFolders.SCHEMA)


def test_store_that_drops_out_leaves_the_reports(spark, tmp_path):
    folders = ReportFolders(spark, str(tmp_path))
    for stores in (("north", "south"), ("north",)):
        folders.write_days("daily", _report(spark, *stores).withColumn("day", F.lit(DAY)), [DAY], 10)
    assert [r.store_id for r in folders.read("daily", [DAY], 10).collect()] == ["north"]


def test_exported_files_of_an_earlier_run_are_replaced(spark, tmp_path):
    for stores in (("s 1", "a+b%"), ("s 1",)):
        rows = _report(spark, *stores)
        files = write_report_files(spark, rows, rows.select("store_id"), str(tmp_path), DAY, 10, 7)
        found = {r.path: r.n_rows for r in files.collect()}
        for path, n in found.items():
            assert len((tmp_path / path).read_text().splitlines()) == n + 1
    name = "store/top_n_sales/daily/top_10_ventes_{}_20240324.data"
    assert (found[name.format("s 1")], found[name.format("a+b%")]) == (1, 0)
    assert sorted(x.name for x in tmp_path.iterdir()) == ["global", "store"]
