"""Jobs over many days read their inputs once, and file names are parsed once per file. All rows are made up."""

import datetime as dt

from shelfrank.operators.batches import batch_audit
from shelfrank.operators.facts import day_prices, price_file_stores
from shelfrank.plans import runs
from shelfrank.plans.inputs import Inputs
from shelfrank.schemas import INBOX_FILE, PRICE_LINE, SALES_LINE
from shelfrank.session import new_run_folder

DAYS = ("20240301", "20240302", "20240304")


def _sale(day, product, qty, tx="1"):
    return (tx, f"{day}T100000+0100", "s", product, qty, f"transactions_{day}.data")


def _price(day, product, price):
    return (f"reference_prod-s_{day}.data", product, price)


def _tables(spark, folder):
    sales = [_sale(d, "a", k + 1) for k, d in enumerate(DAYS)] + [_sale(DAYS[0], "b", 9)]
    prices = [_price(d, p, "2.00") for d in DAYS for p in "ab"]
    spark.createDataFrame(sales, SALES_LINE).write.parquet(f"{folder}/till_lines.parquet")
    spark.createDataFrame(prices, PRICE_LINE).write.parquet(f"{folder}/price_lines.parquet")
    spark.createDataFrame([], INBOX_FILE).write.parquet(f"{folder}/inbox_files.parquet")
    return str(folder)


def test_replay_builds_facts_once_for_all_days(spark, tmp_path, monkeypatch):
    built = []
    build = runs.build_facts
    monkeypatch.setattr(runs, "build_facts", lambda sales, prices, days: built.append(list(days)) or build(sales, prices, days))
    rows = runs.replay_days(spark, _tables(spark, tmp_path), n=1, period=3)
    assert built == [[dt.date(2024, 3, d) for d in (1, 2, 4)]]
    found = {(r["day"].day, r["product_id"], r["qty"]) for r in rows.where("report = 'period_store_qty'").collect()}
    # The cut daily lists of the window are summed: on the 4th, those of the 2nd and the 4th.
    assert found == {(1, "b", 9), (2, "b", 9), (4, "a", 5)}


def test_period_reports_follow_replaced_facts(spark):
    day = dt.date(2024, 3, 1)
    prices = spark.createDataFrame([_price(DAYS[0], "a", "2.00")], PRICE_LINE)
    inputs = lambda qty: Inputs(spark.createDataFrame([_sale(DAYS[0], "a", qty)], SALES_LINE), prices)
    job = runs.DailyRun(spark, new_run_folder(spark, "test-replaced"), inputs(1))
    job.store_facts([day])
    job.publish_daily(day)
    job.inputs = inputs(7)
    job.store_facts([day])
    job.publish_period(day)
    assert {r["qty"] for r in job.report_rows([day], kinds=("period",)).where("report = 'period_store_qty'").collect()} == {7}


def _below_grouping(df):
    return df._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1]


def test_file_names_are_parsed_once_per_file(spark, tmp_path):
    folder = _tables(spark, tmp_path)
    sales, prices = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("till_lines", "price_lines"))
    assert "RLIKE" not in _below_grouping(batch_audit(sales))
    assert "RLIKE" not in _below_grouping(price_file_stores(prices))


def test_prices_take_store_and_day_from_a_join_with_file_names(spark, tmp_path):
    folder = _tables(spark, tmp_path)
    prices = spark.read.parquet(f"{folder}/price_lines.parquet")
    more = [_price("20240302", "a", "3.005"), ("reference_prod-_20240302.data", "a", "9"), ("reference_prod-s_t_20240302.data", "a", "")]
    found = day_prices(prices.unionByName(spark.createDataFrame(more, PRICE_LINE)), [dt.date(2024, 3, k) for k in range(2, 12)])
    assert {(*r[:3], None if r[3] is None else str(r[3])) for r in found.collect()} == {
        ("s", "a", "20240302", "3.01"), ("s", "b", "20240302", "2.00"), ("s_t", "a", "20240302", None),
        ("s", "a", "20240304", "2.00"), ("s", "b", "20240304", "2.00"),
    }
    assert "Join Inner" in found._jdf.queryExecution().optimizedPlan().toString()
