"""Operator tests on small hand-built rows (store, product and receipt ids are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfrank.functions import line_day, price_amount, price_file_day, price_file_store, sales_file_day
from shelfrank.functions.columns import local_receipt_time
from shelfrank.operators import batches as B
from shelfrank.operators.facts import build_facts, daily_totals, priced_facts, resolve_prices
from shelfrank.operators.ranking import sum_by, top_n
from shelfrank.operators.reports import cascade_reports, exact_reports
from shelfrank.schemas import FACTS, PRICE_LINE, SALES_LINE

D = dt.date(2024, 2, 29)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_business_day_is_the_written_day(spark):
    written = {
        "20240229T235959-1100": dt.date(2024, 2, 29),  # already March in UTC
        "20240101T000000+1400": dt.date(2024, 1, 1),  # still December in UTC
        "20230229T120000+0000": None,  # no leap year
        "29/02/2024 12:00": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in written], "sold_at string")
    assert {r[0]: r[1] for r in df.select("sold_at", line_day("sold_at")).collect()} == written


def test_file_names_give_store_and_day(spark):
    names = ["reference_prod-a_1_20240324.data", "reference_prod-a_2_20240324.data",
             "reference_prod-x-y_20240399.data", "reference_prod-_20240324.data", "transactions_20240324_hyp.data"]
    df = spark.createDataFrame([(n,) for n in names], "src_file string")
    got = df.select(price_file_store("src_file"), price_file_day("src_file"), sales_file_day("src_file")).collect()
    assert got[0][0] == "a_1" and got[1][0] == "a_2"
    assert got[0][1] == dt.date(2024, 3, 24)
    assert got[2][1] is None
    assert got[3][0] is None
    assert got[4][2] == dt.date(2024, 3, 24) and got[4][0] is None


def test_daily_totals_count_lines(spark):
    before = D - dt.timedelta(days=1)
    lines = spark.createDataFrame(
        [("north", "tea", D, "r-7", 4), ("north", "tea", before, "r-1", 9), ("south", "tea", D, "r-7", 2),
         ("north", "jam", D, None, 3), ("north", "tea", D, "r-8", 0)],
        "store_id string, product_id string, day date, tx_id string, qty long")
    assert rows(daily_totals(lines), "store_id", "product_id", "day", "n_tx", "qty") == [
        ("north", "jam", D, 0, 3), ("north", "tea", before, 1, 9), ("north", "tea", D, 2, 4), ("south", "tea", D, 1, 2)]


def test_repeats_and_returns_all_count(spark):
    lines = spark.createDataFrame(
        [("s1", "p1", D, "t1", 3), ("s1", "p1", D, "t1", 3), ("s1", "p1", D, "t2", -1)],
        "store_id string, product_id string, day date, tx_id string, qty long")
    assert rows(daily_totals(lines), "n_tx", "qty") == [(3, 5)]


def test_unpriced_sale_drops_and_turnover_is_exact(spark):
    totals = spark.createDataFrame(
        [("north", "tea", D, 2, 3), ("south", "tea", D, 1, 7), ("south", "jam", D, 4, -2)],
        "store_id string, product_id string, day date, n_tx long, qty long")
    # The southern store lists no tea; the northern one's price must not stand in.
    prices = spark.createDataFrame(
        [("north", "tea", D, Decimal("0.07")), ("south", "jam", D, Decimal("3.35")), ("south", "salt", D, Decimal("1.00"))],
        "store_id string, product_id string, day date, price decimal(12,2)")
    assert rows(priced_facts(totals, prices), "store_id", "product_id", "turnover") == [
        ("north", "tea", Decimal("0.21")), ("south", "jam", Decimal("-6.70"))]


def test_highest_price_wins_and_rounds_half_up(spark):
    listings = spark.createDataFrame(
        [("s1", D, "p1", "10.25"), ("s1", D, "p1", "9.5"), ("s1", D, "p2", "2.945"), ("s1", D, "p3", None), ("s1", D, None, "1")],
        "store_id string, day date, product_id string, price string").withColumn("price", price_amount("price"))
    got = rows(resolve_prices(listings), "product_id", "price")
    assert got == [("p1", Decimal("10.25")), ("p2", Decimal("2.95")), ("p3", None)]


def test_top_per_store_keeps_n_rows(spark):
    # Units and turnover rank each store's products in opposite orders.
    facts = spark.createDataFrame(
        [(store, f"item{k}", D, 1, k, Decimal(40 - 10 * k)) for store, many in (("north", 4), ("south", 2)) for k in range(many)], FACTS)
    by_qty = rows(top_n(facts, ["store_id", "day"], "qty", 3), "store_id", "rank", "product_id")
    assert by_qty == [("north", 1, "item3"), ("north", 2, "item2"), ("north", 3, "item1"), ("south", 1, "item1"), ("south", 2, "item0")]
    by_turnover = rows(top_n(facts, ["store_id", "day"], "turnover", 1), "store_id", "rank", "product_id")
    assert by_turnover == [("north", 1, "item0"), ("south", 1, "item0")]


def test_ties_break_by_product_id_as_text(spark):
    facts = spark.createDataFrame([("s1", "9", D, 1, 4, None), ("s1", "10", D, 1, 4, None), ("s1", "8", D, 1, 7, None)], FACTS)
    kept = rows(top_n(facts, ["store_id"], "qty", 2), "product_id")
    assert kept == [("10",), ("8",)]


def test_null_measure_ranks_last(spark):
    facts = spark.createDataFrame([("s1", "a", D, 1, 1, None), ("s1", "b", D, 1, 1, Decimal("0.00"))], FACTS)
    assert rows(top_n(facts, ["store_id"], "turnover", 1), "product_id") == [("b",)]


def test_grouped_sum(spark):
    cents = [("north", "0.10"), ("north", "0.20"), ("north", "-0.30"), ("south", "99999999.99"), ("south", "0.02")]
    facts = spark.createDataFrame([(store, f"item{k}", D, 1, k, Decimal(x)) for k, (store, x) in enumerate(cents)], FACTS)
    assert rows(sum_by(facts, ["store_id"], "turnover"), "store_id", "turnover") == [
        ("north", Decimal("0.00")), ("south", Decimal("100000000.01"))]


def test_cascade_differs_from_exact(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    facts = spark.createDataFrame(
        [("s1", "a", d1, 1, 10, None), ("s1", "c", d1, 1, 9, None), ("s2", "b", d1, 1, 8, None), ("s2", "c", d1, 1, 7, None),
         ("s1", "b", d2, 1, 6, None), ("s1", "c", d2, 1, 5, None), ("s2", "b", d2, 1, 5, None), ("s2", "c", d2, 1, 4, None)], FACTS)
    roster = spark.createDataFrame([("s1",), ("s2",)], "store_id string")
    cascade = cascade_reports(facts, d2, 1, roster)
    exact = exact_reports(facts, d2, 1, roster)
    assert rows(cascade.daily_global_qty, "product_id", "qty") == [("b", 11)]
    assert rows(cascade.period_store_qty, "store_id", "product_id", "qty") == [("s1", "a", 10), ("s2", "b", 13)]
    assert rows(cascade.period_global_qty, "product_id", "qty") == [("b", 11)]
    assert rows(exact["period_store_qty"], "store_id", "product_id", "qty") == [("s1", "c", 14), ("s2", "b", 13)]
    assert rows(exact["period_global_qty"], "product_id", "qty") == [("c", 25)]


def _sales(spark, data):
    return spark.createDataFrame(data, SALES_LINE)


def test_batch_verdicts(spark):
    # One file (or pair of shards) per day of January; each line is its receipt day.
    files = {
        "transactions_20240102.data": ["20240102", "20240102"],
        "transactions_20240103_am.data": ["20240103"],
        "transactions_20240103_pm.data": ["20240104"],
        "transactions_20240105.data": ["20240106", "20240106"],
        "transactions_20240107.data": ["20240107", "2024-1-7"],
    }
    sales = _sales(spark, [("r", f"{d}T081500+0200", "north", "tea", 1, name) for name, days in files.items() for d in days])
    inbox = spark.createDataFrame([("transactions_20240108.data",), ("transactions_20240102.data",)], "file_name string")
    assert rows(B.batch_audit(sales, inbox), "day", "lines", "bad_lines", "n_days", "verdict") == [
        (dt.date(2024, 1, 2), 2, 0, 1, "ok"), (dt.date(2024, 1, 3), 2, 0, 2, "several_days"), (dt.date(2024, 1, 5), 2, 0, 1, "wrong_day"),
        (dt.date(2024, 1, 7), 2, 1, 1, "unreadable"), (dt.date(2024, 1, 8), 0, 0, 0, "empty")]
    B.require_valid_day(sales, "20240102")
    for day, error in ((3, B.SeveralDaysBatch), (5, B.WrongDayBatch), (7, B.UnreadableBatch), (8, B.EmptyBatch)):
        with pytest.raises(error):
            B.require_valid_day(sales, dt.date(2024, 1, day))


def test_receipt_time_is_the_written_one_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 does not exist there on this day
    try:
        df = spark.createDataFrame([("20240310T023000+0100",), ("20240310T256000+0100",), (None,)], "sold_at string")
        assert [r[0] for r in df.select(local_receipt_time("sold_at")).collect()] == [dt.datetime(2024, 3, 10, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_facts_keep_ids_as_text_and_shards_together(spark):
    sales = _sales(spark, [
        ("1", "20240324T100000+0100", "a_1", "007", 1, "transactions_20240324.data"),
        ("2", "20240324T100000+0100", "a_1", "7", 2, "transactions_20240324_2.data"),
        ("3", "20240324T100000+0100", "a_2", "7", 3, "transactions_20240324_2.data"),
    ])
    prices = spark.createDataFrame([
        ("reference_prod-a_1_20240324.data", "007", "1.00"), ("reference_prod-a_1_20240324.data", "7", "2.00"),
        ("reference_prod-a_2_20240324.data", "7", "oops"),
    ], PRICE_LINE)
    got = rows(build_facts(sales, prices, ["2024-03-24"]), "store_id", "product_id", "qty", "turnover")
    assert got == [("a_1", "007", 1, Decimal("1.00")), ("a_1", "7", 2, Decimal("4.00")), ("a_2", "7", 3, None)]


def test_plan_limits_groups_before_the_shuffle_and_pushes_filters(spark, sf_tiny):
    from shelfrank.plans import reports

    df = reports.daily_store_top_qty(spark, sf_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "WindowGroupLimit" in final
    assert "StringStartsWith(src_file,transactions_" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_store_id_folding_matches_unicode_case_folding(spark):
    from shelfrank.operators.audits import _fold

    values = [" Straße ", "STRASSE", "abc\t", "MKT_000001 ", "ΣΟΦΟΣ", "σοφος"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(_fold("s")).collect()]
    assert got == [v.strip().casefold() for v in values]
