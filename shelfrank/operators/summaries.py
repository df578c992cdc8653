"""Daily summaries of distinct products and receipts that answer any range of days.

Distinct counts of single days can't be added up, as the same product sells every
day. So each store and day keeps a small sketch (DataSketches HLL) of its products,
and a range's count comes from merging its days' sketches. Receipts belong to one store and
day, so their daily estimates do add up. Late lines of a day are merged the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import as_date, line_day

# Log2 of a sketch's registers: a standard error of 0.4%, so that 2% holds for every one of many ranges.
SUMMARY_LG_K = 16


def daily_summaries(sales: DataFrame, lg_k: int = SUMMARY_LG_K) -> DataFrame:
    """Sketches per store and receipt day: store_id, products, receipts, day.

    Lines without a store or a readable day are left out. Repeated lines change nothing.
    """
    lines = sales.select("store_id", "product_id", "tx_id", line_day("sold_at").alias("day"))
    product = F.when(F.col("product_id").isNotNull(), F.xxhash64("product_id"))
    receipt = F.when(F.col("tx_id").isNotNull(), F.xxhash64("store_id", "day", "tx_id"))
    return (
        lines.where(F.col("store_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("store_id", "day")
        .agg(F.hll_sketch_agg(product, lg_k).alias("products"), F.hll_sketch_agg(receipt, lg_k).alias("receipts"))
        .select("store_id", "products", "receipts", "day")
    )


def distinct_in_ranges(summaries: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Estimated distinct products and receipts in every range of days from ``first`` to ``last``.

    Returns store_id, first_day, last_day, est_products and est_receipts, per store with
    a line in the range, and with a null store_id for all stores together.
    """
    first, last = as_date(first), as_date(last)
    days = summaries.where(F.col("day").between(first, last)).withColumn("n_receipts", F.hll_sketch_estimate("receipts"))
    chain = days.groupBy("day").agg(F.hll_union_agg("products").alias("products"), F.sum("n_receipts").alias("n_receipts"))
    columns = ["store_id", "day", "products", "n_receipts"]
    rows = days.select(columns).unionByName(chain.withColumn("store_id", F.lit(None).cast("string")))

    # A range counts the same if it begins or ends on days without lines around it. So only ranges between
    # days with lines are merged; each then stands for all first days after the trading day before it
    # ("since") and all last days before the next trading day ("until").
    by_day = Window.partitionBy("store_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (
        rows.withColumn("since", F.coalesce(F.date_add(F.lag("day").over(by_day), 1), F.lit(first)))
        .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)))
        .withColumn("starts", F.collect_list(F.struct(F.col("day").alias("start"), "since")).over(so_far))
        .select(*columns, "until", F.inline("starts"))
    )
    running = Window.partitionBy("store_id", "start").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.select(
        "store_id",
        "start",
        "since",
        "day",
        "until",
        F.hll_sketch_estimate(F.hll_union_agg("products").over(running)).cast("double").alias("est_products"),
        F.sum("n_receipts").over(running).cast("double").alias("est_receipts"),
    )
    return merged.withColumn("first_day", F.explode(F.sequence("since", "start"))).select(
        "store_id", "first_day", F.explode(F.sequence("day", "until")).alias("last_day"), "est_products", "est_receipts"
    )
