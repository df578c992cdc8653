"""Distinct counts of any range of days, from summaries stored per day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import as_date
from shelfrank.operators.summaries import daily_summaries, distinct_in_ranges
from shelfrank.plans.inputs import load_inputs, sales_days
from shelfrank.session import new_run_folder

SUMMARY = "store_id string, products binary, receipts binary, day date"


def store_summaries(sales: DataFrame, warehouse: str, days: Iterable[str | dt.date] | None = None) -> None:
    """Summarise the lines of the given receipt days (default: all) into ``<warehouse>/summaries/day=<D>``.

    A day with lines replaces its earlier summary; other days stay as they are.
    """
    found = daily_summaries(sales)
    if days is not None:
        found = found.where(F.col("day").isin([as_date(d) for d in days]))
    (
        found.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{warehouse.rstrip('/')}/summaries")
    )


def stored_range_counts(spark: SparkSession, warehouse: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Distinct products and receipts of every range between two days, without reading sales lines."""
    return distinct_in_ranges(spark.read.schema(SUMMARY).parquet(f"{warehouse.rstrip('/')}/summaries"), first, last)


def range_distinct_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Summarise the sales log once, then estimate the distinct products and receipts of every range of its days.

    The span runs from the first to the last day that a sales file names. Per store, and
    with a null store_id for the whole chain; every estimate is within 2%.
    """
    sales = load_inputs(spark, tables_dir).sales
    days = sales_days(sales)
    if not days:
        raise ValueError("no sales file names a day")
    warehouse = warehouse or new_run_folder(spark, "range-counts")
    store_summaries(sales, warehouse)
    return stored_range_counts(spark, warehouse, days[0], days[-1])
