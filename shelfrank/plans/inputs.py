"""Loading the three input tables and choosing the default business day."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import as_date
from shelfrank.functions.columns import SALES_FILE_PATTERN
from shelfrank.operators.batches import batch_filter, latest_sales_day, sales_file_days
from shelfrank.sources import inbox_files, price_lines, read_price_files, read_sales_files, sales_lines


@dataclass(frozen=True)
class Inputs:
    """The chain's raw inputs as DataFrames: sales lines, price lines and, if one is kept, the inbox log."""

    sales: DataFrame
    prices: DataFrame
    inbox: DataFrame | None = None


def load_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Read the landed tables of one folder with their explicit schemas."""
    return Inputs(sales_lines(spark, tables_dir), price_lines(spark, tables_dir), inbox_files(spark, tables_dir))


def waiting_inputs(spark: SparkSession, inbox_dirs: Iterable[str]) -> Inputs:
    """The sales and price files waiting in inbox folders, as the lines they hold."""
    folders = list(inbox_dirs)
    return Inputs(read_sales_files(spark, folders), read_price_files(spark, folders))


def latest_waiting_day(sales: DataFrame) -> dt.date:
    """The latest day named by a waiting sales file that holds a line, without reading the files of other days."""
    days = set()
    for path in sales.inputFiles():
        name = re.match(SALES_FILE_PATTERN, path.rsplit("/", 1)[1])
        try:
            days |= {as_date(name[1])} if name else set()
        except ValueError:  # eight digits that are no date
            pass
    for day in sorted(days, reverse=True):
        if not sales.where(batch_filter([day])).isEmpty():
            return day
    return latest_sales_day(sales)


def resolve_day(sales: DataFrame, day: str | dt.date | None) -> dt.date:
    """The given day, or the latest sales day when none is given."""
    return latest_sales_day(sales) if day is None else as_date(day)


def sales_days(sales: DataFrame) -> list[dt.date]:
    """Every day named by a sales file, ascending (one row per day returns)."""
    rows = sales_file_days(sales).where(F.col("day").isNotNull()).collect()
    return sorted({r["day"] for r in rows})
