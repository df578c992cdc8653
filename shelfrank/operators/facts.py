"""Priced daily facts: sales totals per store, product and day, joined to prices.

Totals are aggregated before the join, and resolved prices are aggregated on
the same keys, so both join sides arrive hash-partitioned on
(store_id, product_id, day) and the join adds no shuffle of its own. The number
of partitions grows with the lines, which bounds the memory of a task.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import (
    as_date,
    day8_to_date,
    day_digits,
    price_amount,
    price_file_day,
    price_file_store,
)
from shelfrank.operators.batches import MANY_DAYS, batch_filter
from shelfrank.schemas import TURNOVER_TYPE

# Up to this many days, price lines are filtered by the names of their files.
FEW_DAYS = 7

# Lines that a task groups at most, on average: larger tables get more tasks, not more memory per task.
LINES_PER_TASK = 2_000_000

DAY8_KEYS = ("store_id", "product_id", "day8")
FACT_COLUMNS = ["store_id", "product_id", "day", "n_tx", "qty", "turnover"]


def price_file_filter(days: Iterable[str | dt.date], column: str = "src_file") -> Column:
    """Lines of the price files of the given days, as name tests the scan can push down
    (a set-membership test on the day digits when there are many days)."""
    name = F.col(column)
    digits = sorted({day_digits(d) for d in days})
    if not digits:
        return F.lit(False)
    if len(digits) > MANY_DAYS:
        return name.startswith("reference_prod-") & name.endswith(".data") & F.substring(name, -14, 9).isin([f"_{d}" for d in digits])
    tests = [name.endswith(f"_{d}.data") for d in digits]
    return name.startswith("reference_prod-") & reduce(lambda a, b: a | b, tests)


def price_listings(price_lines: DataFrame, days: Iterable[str | dt.date] | None = None) -> DataFrame:
    """Every line of the price files, tagged with the store and day of its file name.

    Lines of files whose name does not parse are left out. The price text
    becomes a decimal rounded half up to cents; empty or unreadable text is null.
    """
    lines = price_lines
    if days is not None:
        lines = lines.where(price_file_filter(days))
    tagged = lines.select(
        price_file_store("src_file").alias("store_id"),
        price_file_day("src_file").alias("day"),
        F.col("product_id"),
        price_amount("price").alias("price"),
    ).where(F.col("store_id").isNotNull() & F.col("day").isNotNull())
    if days is not None:
        tagged = tagged.where(F.col("day").isin([as_date(d) for d in days]))
    return tagged


def per_file_product(price_lines: DataFrame, summary: Callable[[DataFrame, Sequence[str]], DataFrame]) -> DataFrame:
    """``summary`` of all listings per store, product and day.

    A valid name stands for one store and day. So the lines are grouped by a number for their
    file, and names are parsed once per file, not per line. Files without a valid name drop out
    last: tested before the first join, Spark would repeat the test for every line.
    """
    names = price_lines.select("src_file").distinct()  # one per store and day: small enough to broadcast
    numbers = names.withColumn("file", F.row_number().over(Window.orderBy("src_file")))
    lines = price_lines.join(F.broadcast(numbers), "src_file")
    lines = lines.select("file", "product_id", price_amount("price").alias("price"))
    found = summary(dealt_by(lines, ["file", "product_id"], grouping_tasks(price_lines)), ["file", "product_id"])
    files = numbers.select("file", price_file_store("src_file").alias("store_id"), price_file_day("src_file").alias("day"))
    return found.join(F.broadcast(files.where(F.col("store_id").isNotNull() & F.col("day").isNotNull())), "file").drop("file")


def grouping_tasks(*tables: DataFrame) -> int:
    """Tasks that group the lines of these tables: Spark's setting, or more when tables are large."""
    needed = [math.ceil(table.count() / LINES_PER_TASK) for table in tables]
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), *needed)


def dealt_by(lines: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """The lines dealt to tasks by the keys they are grouped on next.

    Few lines of a file split share their keys, so grouping lines where they are read would
    shrink little, yet hold nearly every line of the split in memory. With the number of tasks
    given, Spark doesn't merge them into fewer, larger ones.
    """
    return lines.where(F.col("product_id").isNotNull()).repartition(tasks, *keys)


def resolve_prices(listings: DataFrame, keys: Sequence[str] = ("store_id", "product_id", "day")) -> DataFrame:
    """One price per store, product and day: the highest listed, null if all are null."""
    return listings.where(F.col("product_id").isNotNull()).groupBy(*keys).agg(F.max("price").alias("price"))


def daily_totals(lines: DataFrame, day_column: str = "day") -> DataFrame:
    """Per store, product and day: lines with a tx_id (``n_tx``) and units (``qty``).

    Every line counts, repeats and zero or negative quantities included.
    """
    return (
        lines.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col(day_column).isNotNull())
        .groupBy("store_id", "product_id", F.col(day_column).alias(day_column))
        .agg(F.count("tx_id").alias("n_tx"), F.sum("qty").alias("qty"))
    )


def priced_facts(totals: DataFrame, prices: DataFrame, day_column: str = "day") -> DataFrame:
    """Join totals to resolved prices; a sale without a listing drops out."""
    day = F.col("day") if day_column == "day" else day8_to_date(day_column)
    return totals.join(prices, ["store_id", "product_id", day_column], "inner").select(
        "store_id",
        "product_id",
        day.alias("day"),
        "n_tx",
        "qty",
        (F.col("price") * F.col("qty")).cast(TURNOVER_TYPE).alias("turnover"),
    )


def batch_lines(sales: DataFrame, days: Iterable[str | dt.date]) -> DataFrame:
    """Lines of the given days' sales files with ``day8``, their file's ``yyyyMMdd``."""
    wanted = [day_digits(d) for d in days]
    day8 = F.substring("src_file", 14, 8)
    return sales.where(batch_filter(wanted) & day8.isin(wanted)).withColumn("day8", day8)


def price_lines_of(price_lines: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The lines to search for the prices of the given days.

    For a few days the name tests let the scan skip row groups; for more they cost more than they save.
    """
    return price_lines.where(price_file_filter(days)) if len(days) <= FEW_DAYS else price_lines


def day_prices(price_lines: DataFrame, days: Iterable[str | dt.date], tasks: int | None = None) -> DataFrame:
    """Resolved prices of the given days keyed by store, product and ``day8``.

    Lines get the store and day of their file by a join with the few file names, so no
    name is taken apart per line; the highest price of a product wins.
    """
    wanted = [as_date(d) for d in days]
    lines = price_lines_of(price_lines, wanted)
    files = price_files(lines).where(F.col("day").isin(wanted)).select("src_file", "store_id", F.date_format("day", "yyyyMMdd").alias("day8"))
    listings = lines.join(F.broadcast(files), "src_file").select(*DAY8_KEYS, price_amount("price").alias("price"))
    return resolve_prices(dealt_by(listings, DAY8_KEYS, tasks or grouping_tasks(lines)), DAY8_KEYS)


def facts_by_day8(lines: DataFrame, price_lines: DataFrame, days: Iterable[str | dt.date]) -> DataFrame:
    """Priced facts of sales lines that carry their day as ``day8``.

    Both sides are dealt to the same tasks by (store_id, product_id, day8), so neither
    the sums nor the join need a further shuffle.
    """
    wanted = [as_date(d) for d in days]
    tasks = grouping_tasks(lines, price_lines_of(price_lines, wanted))
    has_id = F.when(F.col("tx_id").isNotNull(), 1).alias("tx_id")  # ids are only counted, so none is shuffled
    totals = daily_totals(dealt_by(lines.select(*DAY8_KEYS, has_id, "qty"), DAY8_KEYS, tasks), "day8")
    return priced_facts(totals, day_prices(price_lines, wanted, tasks), "day8")


def build_facts(sales: DataFrame, price_lines: DataFrame, days: Iterable[str | dt.date]) -> DataFrame:
    """Priced facts of days whose batches were already validated.

    For a validated day every line carries the file's day, so grouping by the
    file day equals grouping by the receipt day.
    """
    wanted = [as_date(d) for d in days]
    return facts_by_day8(batch_lines(sales, wanted), price_lines, wanted)


def store_roster(price_lines: DataFrame, day: str | dt.date) -> DataFrame:
    """Stores that sent a price file for the day; only they get store report files."""
    d = as_date(day)
    return price_file_stores(price_lines.where(price_file_filter([d]))).where(F.col("day") == F.lit(d)).select("store_id")


def price_file_stores(price_lines: DataFrame) -> DataFrame:
    """Every (store_id, day) that has a price file, from the distinct file names.

    A valid name maps to exactly one store and day, so no second distinct is needed.
    """
    return price_files(price_lines).select("store_id", "day")


def price_files(price_lines: DataFrame) -> DataFrame:
    """Every price file with a valid name: src_file, store_id and day.

    Store and day depend on the file's number of lines, so that Spark can't move the
    tests below the grouping, where they would parse the name of every line.
    """
    names = price_lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"))
    store, day = (F.when(F.col("lines") > 0, part("src_file")) for part in (price_file_store, price_file_day))
    return names.select("src_file", store.alias("store_id"), day.alias("day")).where(F.col("day").isNotNull())
