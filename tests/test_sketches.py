"""Estimates stay within their promised error of the exact answers."""

from pyspark.sql import functions as F

from shelfrank.functions import line_day
from shelfrank.plans import audits
from shelfrank.plans.inputs import load_inputs


def test_distinct_products_within_five_percent(spark, sf_small):
    est = {(r[0], r[1]): r[2] for r in audits.approx_distinct_products(spark, sf_small).collect()}
    s = load_inputs(spark, sf_small).sales.withColumn("day", line_day("sold_at"))
    exact = s.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("day").isNotNull()).groupBy(
        "store_id", "day").agg(F.countDistinct("product_id").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r[0], r[1])] - r[2]) <= 0.05 * r[2]


def test_distinct_receipts_within_two_percent(spark, sf_small):
    est = {r[0]: r[1] for r in audits.approx_distinct_receipts(spark, sf_small).collect()}
    s = load_inputs(spark, sf_small).sales.withColumn("day", line_day("sold_at"))
    exact = s.where(F.col("store_id").isNotNull() & F.col("tx_id").isNotNull() & F.col("day").isNotNull()).groupBy(
        "day").agg(F.countDistinct("store_id", "tx_id").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[r[0]] - r[1]) <= 0.02 * r[1]


def test_price_quantiles_near_exact_rank(spark, sf_small):
    from shelfrank.operators.facts import price_listings, resolve_prices

    prices = resolve_prices(price_listings(load_inputs(spark, sf_small).prices)).where(F.col("price").isNotNull())
    by_day = {}
    for r in prices.select("day", F.col("price").cast("double").alias("p")).collect():
        by_day.setdefault(r[0], []).append(r[1])
    for day, p50, p90 in audits.approx_price_quantiles(spark, sf_small).collect():
        values = sorted(by_day[day])
        n = len(values)
        for q, got in ((0.5, p50), (0.9, p90)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_products_meet_thresholds(spark, sf_small):
    lines = load_inputs(spark, sf_small).sales.where(F.col("product_id").isNotNull())
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in audits.approx_top_products(spark, sf_small).collect()}
    for p, c in exact.items():
        if c >= 0.005 * total:
            assert p in got
        if c < 0.004 * total:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.0001 * total
