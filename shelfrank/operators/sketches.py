"""Approximate answers in one pass with bounded memory per group.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``):
sketches are built map-side and merged, so a store or day holding a third of
all lines costs one sketch per task, never its raw values; small groups stay
in the sketch's exact sparse mode. Quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``), likewise merged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import day8_to_date

# Sketch sizes (log2 of the register count). Relative standard error is about
# 1.04 / sqrt(2^k): 0.8% for 14 and 0.4% for 16, so the estimates stay within
# 5% (products per store and day) and 2% (receipts per day) with a wide margin.
PRODUCTS_LG_K = 14
RECEIPTS_LG_K = 16
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Products a frequent-items sketch tracks; a count is off by at most some 0.003% of all lines.
TRACKED_PRODUCTS = 100_000


def approx_distinct_products(sales: DataFrame, lg_k: int = PRODUCTS_LG_K) -> DataFrame:
    """Estimated distinct products sold per store and receipt day."""
    lines = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    out = lines.groupBy("store_id", F.substring("sold_at", 1, 8).alias("d8")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).cast("double").alias("est_products")
    )
    return out.select("store_id", day8_to_date("d8").alias("day"), "est_products").where(F.col("day").isNotNull())


def approx_distinct_receipts(sales: DataFrame, lg_k: int = RECEIPTS_LG_K) -> DataFrame:
    """Estimated chain-wide receipts (distinct store and tx id) per receipt day.

    A receipt is keyed by a 64-bit hash of the (store, tx id) pair.
    """
    lines = sales.where(F.col("store_id").isNotNull() & F.col("tx_id").isNotNull())
    out = lines.groupBy(F.substring("sold_at", 1, 8).alias("d8")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("store_id", "tx_id"), lg_k)).cast("double").alias("est_receipts")
    )
    return out.select(day8_to_date("d8").alias("day"), "est_receipts").where(F.col("day").isNotNull())


def approx_price_quantiles(prices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the day's resolved listed prices."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("day")
        .agg(q.alias("q"))
        .select("day", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )


def frequent_products(sales: DataFrame, share: float = 0.005, tracked: int = TRACKED_PRODUCTS) -> DataFrame:
    """Products making up at least ``share`` of all sales lines, with estimated line counts.

    One pass: each task keeps a frequent-items sketch of at most ``tracked``
    products and the sketches are merged. At most 1 / ``share`` products can qualify.
    """
    found = (
        sales.where(F.col("product_id").isNotNull())
        .agg(F.expr(f"approx_top_k(product_id, {math.ceil(1 / share)}, {tracked})").alias("top"), F.count("*").alias("total"))
        .select("total", F.inline("top").alias("product_id", "est_lines"))
    )
    return found.where(F.col("est_lines") >= share * F.col("total")).select("product_id", F.col("est_lines").cast("double").alias("est_lines"))
