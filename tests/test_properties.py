"""Properties of the reports that hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.operators.reports import cascade_reports, exact_reports
from shelfrank.plans import reports as R
from shelfrank.plans.inputs import load_inputs
from shelfrank.schemas import FACTS

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


facts_strategy = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.sampled_from(["a", "b", "c", "d", "10", "9"]),
              st.sampled_from([D1, D2]), st.integers(-5, 50)),
    min_size=1, max_size=30, unique_by=lambda t: (t[0], t[1], t[2]),
)


@settings(max_examples=5, deadline=None)
@given(facts_strategy)
def test_cascade_equals_exact_when_nothing_is_cut(spark, data):
    facts = spark.createDataFrame([(s, p, d, 1, q, None) for s, p, d, q in data], FACTS)
    roster = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "store_id string")
    cascade = cascade_reports(facts, D2, 100, roster)
    exact = exact_reports(facts, D2, 100, roster)
    for name in ("daily_global_qty", "period_store_qty", "period_global_qty"):
        got = getattr(cascade, name)
        cols = [c for c in got.columns if c != "rank"]
        assert rows(got, *cols) == rows(exact[name], *cols)


@settings(max_examples=5, deadline=None)
@given(facts_strategy, st.integers(1, 3))
def test_ranks_are_dense_and_bounded(spark, data, n):
    facts = spark.createDataFrame([(s, p, d, 1, q, None) for s, p, d, q in data], FACTS)
    roster = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "store_id string")
    reports = cascade_reports(facts, D2, n, roster)
    for name, df in reports.items():
        keys = ["store_id"] if "store_id" in df.columns else []
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"), F.max("rank").alias("m")).collect()
        for g in grouped:
            if g["c"]:
                assert g["c"] == g["m"] <= n


def test_one_day_period_equals_daily_lists(spark, sf_tiny):
    daily = R.daily_store_top_qty(spark, sf_tiny)
    period = R.period_store_top_qty(spark, sf_tiny, period=1)
    assert rows(daily, "store_id", "product_id", "qty", "rank") == rows(period, "store_id", "product_id", "qty", "rank")
    g_daily = R.daily_global_top_turnover(spark, sf_tiny)
    g_period = R.period_global_top_turnover(spark, sf_tiny, period=1)
    assert rows(g_daily, "product_id", "turnover", "rank") == rows(g_period, "product_id", "turnover", "rank")


def test_partitioning_of_the_input_does_not_matter(spark, sf_tiny):
    from shelfrank.operators.facts import build_facts
    from shelfrank.operators.reports import daily_store_top

    inputs = load_inputs(spark, sf_tiny)
    day = ["2024-03-24"]
    a = daily_store_top(build_facts(inputs.sales, inputs.prices, day), "turnover", 5)
    b = daily_store_top(build_facts(inputs.sales.repartition(7), inputs.prices.repartition(3).orderBy(F.rand(1)), day), "turnover", 5)
    cols = a.columns
    assert rows(a, *cols) == rows(b, *cols)
