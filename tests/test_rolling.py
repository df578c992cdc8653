"""Rolling period reports equal the period report of each end day, early days included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.reports import rolling_sum, week_change
from shelfrank.plans import reports as R
from shelfrank.plans.reports_sql import WEEK_OVER_WEEK
from tests.oracle import assert_same_or_rejected

CASES = [
    (R.rolling_period_store_top_qty, R.period_store_top_qty),
    (R.rolling_period_global_top_turnover, R.period_global_top_turnover),
    (R.rolling_period_global_top_qty, R.period_global_top_qty),
    (R.rolling_period_store_top_turnover, R.period_store_top_turnover),
]


@pytest.mark.parametrize("rolling,single", CASES, ids=[c[0].__name__ for c in CASES])
def test_rolling_equals_single_end_days(spark, sf_tiny, rolling, single):
    rows = rolling(spark, sf_tiny)
    ends = sorted(r[0] for r in rows.select("end_day").distinct().collect())
    assert ends
    for end in (ends[0], ends[1], ends[-1]):
        got = sorted(tuple(r) for r in rows.where(F.col("end_day") == end).drop("end_day").collect())
        want = sorted(tuple(r) for r in single(spark, sf_tiny, day=end).collect())
        assert got == want, end


def test_week_over_week_matches_sql(spark, tables):
    assert_same_or_rejected(lambda: R.week_over_week(spark, tables), tables, WEEK_OVER_WEEK)


def test_week_change_pairs_days(spark):
    """Made-up facts: a product of one week only, one without amounts, and a day outside the pairs."""
    day = lambda k: dt.date(2024, 3, k)
    rows = [("s", "a", day(20), 5, 10), ("s", "a", day(13), 2, 4), ("s", "a", day(14), 90, 90), ("s", "b", day(13), 1, 3), ("s", "c", day(20), None, None)]
    facts = spark.createDataFrame(rows, "store_id string, product_id string, day date, qty long, turnover long")
    facts = facts.withColumn("turnover", F.col("turnover").cast("decimal(38,2)"))
    found = {r[1]: tuple(None if x is None else int(x) for x in r[2:]) for r in week_change(facts, [day(20)]).collect()}
    assert found == {"a": (5, 2, 10, 4, 6), "b": (None, 1, None, 3, -3), "c": (None, None, None, None, 0)}


def test_rolling_sum_sends_each_row_once(spark):
    """Made-up days: a gap, two rows of one day, and windows with nothing to sum."""
    day = lambda k: dt.date(2024, 3, k)
    rows = [("a", day(1), 5), ("a", day(3), None), ("a", day(3), 2), ("a", day(9), None), ("b", day(2), 1)]
    daily = spark.createDataFrame(rows, "product_id string, day date, qty long")
    sums = rolling_sum(daily, ["product_id"], "qty", 3, [day(k) for k in (1, 3, 4, 5, 6, 9)])
    found = {(r["product_id"], r["end_day"].day): r["qty"] for r in sums.collect()}
    assert found == {("a", 1): 5, ("a", 3): 7, ("a", 4): 2, ("a", 5): 2, ("a", 9): None, ("b", 3): 1, ("b", 4): 1}
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.split("\n") if "Exchange" in line and "end_day" in line]
