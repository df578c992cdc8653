"""Sales-batch selection and the day check every daily job starts with.

A day's batch is every line of its sales files, whatever the shard suffix.
A batch may be processed only if all its lines carry the file's own day;
the audit gives one verdict per day so failing days can be skipped and
recorded, and ``require_valid_day`` raises a distinct error per verdict.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import as_date, day8_to_date, day_digits, line_day, sales_file_day
from shelfrank.functions.columns import is_sales_file

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"
SEVERAL_DAYS = "several_days"
WRONG_DAY = "wrong_day"


class BatchRejected(ValueError):
    """A day's sales batch failed validation; nothing of that day may be written."""

    verdict = "rejected"

    def __init__(self, day: dt.date, detail: str):
        super().__init__(f"sales batch of {day.isoformat()} rejected ({self.verdict}): {detail}")
        self.day = day


class EmptyBatch(BatchRejected):
    verdict = EMPTY


class UnreadableBatch(BatchRejected):
    verdict = UNREADABLE


class SeveralDaysBatch(BatchRejected):
    verdict = SEVERAL_DAYS


class WrongDayBatch(BatchRejected):
    verdict = WRONG_DAY


_ERRORS = {EMPTY: EmptyBatch, UNREADABLE: UnreadableBatch, SEVERAL_DAYS: SeveralDaysBatch, WRONG_DAY: WrongDayBatch}


# Above this many days a filter tests the day digits against a hashed set
# instead of one prefix test per day.
MANY_DAYS = 32


def batch_filter(days: Iterable[str | dt.date], column: str = "src_file") -> Column:
    """Lines of the sales files of the given days.

    For a few days it is prefix and suffix tests on the file name, which the
    Parquet scan can use to skip row groups; for many days (a backfill) one
    set-membership test on the name's day digits keeps the predicate small.
    """
    name = F.col(column)
    digits = sorted({day_digits(d) for d in days})
    if not digits:
        return F.lit(False)
    if len(digits) > MANY_DAYS:
        return name.startswith("transactions_") & name.endswith(".data") & F.substring(name, 14, 8).isin(digits)
    tests = [name.startswith(f"transactions_{d}") for d in digits]
    return reduce(lambda a, b: a | b, tests) & name.endswith(".data")


def with_batch_days(sales: DataFrame) -> DataFrame:
    """Add ``file_day`` (from the file name) and ``line_day`` (from the receipt time)."""
    return sales.withColumn("file_day", sales_file_day("src_file")).withColumn("line_day", line_day("sold_at"))


def day_batch(sales: DataFrame, day: str | dt.date) -> DataFrame:
    """All lines of one day's sales files, repeats kept, with ``line_day`` added."""
    return sales.where(batch_filter([day])).withColumn("line_day", line_day("sold_at"))


def batch_audit(
    sales: DataFrame,
    inbox: DataFrame | None = None,
    days: Iterable[str | dt.date] | None = None,
) -> DataFrame:
    """One row per day named by a sales file: lines, bad_lines, n_days and the verdict.

    Lines are first counted per (file day, line day) pair, a map-side combined
    aggregate whose output is tiny, so even a store or day holding a third of
    all lines never reaches one task whole. Days named only in the inbox log
    (a file that arrived empty) get ``lines = 0`` and verdict ``empty``.
    """
    wanted = None if days is None else [as_date(d) for d in days]
    lines = sales if wanted is None else sales.where(batch_filter(wanted))
    # Count on the raw strings first (file name, first 8 characters of the
    # receipt time); names and days are parsed only on these few groups.
    raw = lines.groupBy("src_file", F.substring("sold_at", 1, 8).alias("d8")).agg(F.count(F.lit(1)).alias("lines"))
    # The day depends on the group's count, so that Spark can't move the test for a
    # missing day below the grouping, where it would parse the name of every line.
    day = F.when(F.col("lines") > 0, sales_file_day("src_file"))
    # Per day, the distinct receipt days form a set of calendar dates, which
    # stays tiny whatever the number of lines.
    counted = raw.select(day.alias("day"), day8_to_date("d8").alias("line_day"), "lines")
    if inbox is not None:
        arrived = inbox.where(is_sales_file("file_name")).select(
            sales_file_day("file_name").alias("day"),
            F.lit(None).cast("date").alias("line_day"),
            F.lit(0).cast("bigint").alias("lines"),
        )
        counted = counted.unionByName(arrived if wanted is None else arrived.where(F.col("day").isin(wanted)))
    audit = (
        counted.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(F.col("line_day").isNull(), F.col("lines")).otherwise(F.lit(0))).alias("bad_lines"),
            F.size(F.collect_set("line_day")).cast("bigint").alias("n_days"),
            F.max("line_day").alias("single_day"),
        )
    )
    verdict = (
        F.when(F.col("lines") == 0, F.lit(EMPTY))
        .when(F.col("bad_lines") > 0, F.lit(UNREADABLE))
        .when(F.col("n_days") > 1, F.lit(SEVERAL_DAYS))
        .when(F.col("single_day") != F.col("day"), F.lit(WRONG_DAY))
        .otherwise(F.lit(OK))
    )
    return audit.select("day", "lines", "bad_lines", "n_days", verdict.alias("verdict"))


def raise_unless_ok(day: dt.date, row) -> None:
    """Raise the error of a day's verdict; ``row`` is its audit row or None."""
    if row is None or row["verdict"] == EMPTY:
        raise EmptyBatch(day, "no sales line in the day's files")
    verdict = row["verdict"]
    if verdict == OK:
        return
    detail = {
        UNREADABLE: f"{row['bad_lines']} of {row['lines']} lines have no readable receipt day",
        SEVERAL_DAYS: f"lines carry {row['n_days']} different receipt days",
        WRONG_DAY: "the lines carry another receipt day than the file name",
    }[verdict]
    raise _ERRORS[verdict](day, detail)


def require_valid_day(sales: DataFrame, day: str | dt.date) -> None:
    """Check one day's batch and raise the error of its verdict unless it is ok.

    This is one small aggregate over the day's files; its result is one row.
    """
    d = as_date(day)
    rows = batch_audit(sales, days=[d]).collect()
    raise_unless_ok(d, rows[0] if rows else None)


def verdicts(sales: DataFrame, days: Iterable[str | dt.date], inbox: DataFrame | None = None) -> dict[dt.date, str]:
    """Verdict per requested day (``empty`` when no file names it); one row per day returns."""
    wanted = [as_date(d) for d in days]
    found = {r["day"]: r["verdict"] for r in batch_audit(sales, inbox, wanted).collect()}
    return {d: found.get(d, EMPTY) for d in wanted}


def valid_days(sales: DataFrame, days: Iterable[str | dt.date]) -> list[dt.date]:
    """The days among ``days`` whose batch passes, in ascending order."""
    return sorted(d for d, v in verdicts(sales, days).items() if v == OK)


def sales_file_days(sales: DataFrame) -> DataFrame:
    """The days that sales files name, from the file names alone.

    Grouping on a fixed-length prefix is a cheap map-side combine; only the
    few distinct prefixes are parsed into days.
    """
    return (
        sales.where(F.col("src_file").endswith(".data"))
        .select(F.substring("src_file", 1, 21).alias("prefix"))
        .distinct()
        .select(sales_file_day(F.concat("prefix", F.lit(".data"))).alias("day"))
    )


def latest_sales_day(sales: DataFrame) -> dt.date:
    """The latest day named by a sales file: the default business day of a run."""
    row = sales_file_days(sales).select(F.max("day").alias("d")).collect()[0]
    if row["d"] is None:
        raise EmptyBatch(dt.date.today(), "no sales file names a day")
    return row["d"]


def window_audit(sales: DataFrame, day: str | dt.date | None, period: int = 1):
    """Audit rows of the P days ending ``day`` in one job: ``(day, {day: row or None})``.

    Without a day, the latest day named by a sales file is taken. Finding it
    reads only the file names; receipt times are read for the window alone.
    """
    d = latest_sales_day(sales) if day is None else as_date(day)
    window = [d - dt.timedelta(days=k) for k in range(max(period, 1) - 1, -1, -1)]
    rows = {r["day"]: r for r in batch_audit(sales, days=window).collect()}
    return d, {x: rows.get(x) for x in window}


def ok_days(rows: dict) -> list[dt.date]:
    """Days whose audit row has verdict ok, ascending."""
    return sorted(d for d, r in rows.items() if r is not None and r["verdict"] == OK)
