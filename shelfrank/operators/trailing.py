"""Totals of a trailing window, kept up to date by the days that enter and leave it.

Sums of units and turnover can be taken back, so the window's totals follow from the
previous ones without summing all its days again. How many facts stand behind each sum
is kept too: it tells a total of zero from one with nothing to sum, and drops products
whose last sale has left the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.schemas import TURNOVER_TYPE

COUNTS = ["n_facts", "n_qty", "n_turnover"]


def fact_totals(facts: DataFrame, sign: int = 1) -> DataFrame:
    """Facts as terms of a window's totals; with ``sign`` -1, as terms to take back."""
    count = lambda given: F.when(given, F.lit(sign)).otherwise(F.lit(0)).cast("bigint")
    return facts.select(
        "store_id",
        "product_id",
        (F.coalesce("qty", F.lit(0)) * sign).cast("bigint").alias("sum_qty"),
        (F.coalesce("turnover", F.lit(0)) * sign).cast(TURNOVER_TYPE).alias("sum_turnover"),
        count(F.lit(True)).alias("n_facts"),
        count(F.col("qty").isNotNull()).alias("n_qty"),
        count(F.col("turnover").isNotNull()).alias("n_turnover"),
    )


def add_up(*terms: DataFrame) -> DataFrame:
    """Totals per store and product over totals and terms; products without a fact left are dropped."""
    rows = terms[0]
    for more in terms[1:]:
        rows = rows.unionByName(more)
    sums = [F.sum(c).alias(c) for c in ("sum_qty", "sum_turnover", *COUNTS)]
    return rows.groupBy("store_id", "product_id").agg(*sums).where("n_facts > 0")


def measures(totals: DataFrame) -> DataFrame:
    """Totals with ``qty`` and ``turnover``, null where the window holds nothing to sum."""
    return totals.withColumns(
        {m: F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}")) for m in ("qty", "turnover")}
    ).drop("sum_qty", "sum_turnover", *COUNTS)
