"""The eight best-seller reports and their exact counterparts.

{per store, chain-wide} x {quantity, turnover} x {one day, trailing P days}.

The published lists cascade: the chain-wide daily list sums the stores'
daily lists *after* each was cut to N, the period store list sums P days of
cut daily store lists, and the period chain-wide list sums P days of cut daily
chain-wide lists. Totals may therefore understate a product and the true
leader can be missing; the ``exact_*`` functions rank the uncut facts instead.
Both share one ranking order (measure descending, nulls last, product id).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import as_date
from shelfrank.operators.ranking import sum_by, top_n

STORE_KEYS = ["store_id", "day"]

REPORT_NAMES = (
    "daily_store_qty",
    "daily_store_turnover",
    "daily_global_qty",
    "daily_global_turnover",
    "period_store_qty",
    "period_store_turnover",
    "period_global_qty",
    "period_global_turnover",
)


def _check_measure(measure: str) -> None:
    if measure not in ("qty", "turnover"):
        raise ValueError(f"unknown measure {measure!r}; use 'qty' or 'turnover'")


def daily_store_top(facts: DataFrame, measure: str, n: int) -> DataFrame:
    """Each store's top N fact rows per day, all fact columns plus ``rank``."""
    _check_measure(measure)
    return top_n(facts, STORE_KEYS, measure, n).select(
        "store_id", "product_id", "day", "n_tx", "qty", "turnover", "rank"
    )


def daily_global_top(store_rows: DataFrame, measure: str, n: int) -> DataFrame:
    """Chain-wide top N per day of the measure summed by product.

    Fed with daily store lists this is the published (cascaded) list; fed with
    uncut facts it is the exact one.
    """
    _check_measure(measure)
    return top_n(sum_by(store_rows, ["product_id", "day"], measure), ["day"], measure, n).select(
        "product_id", "day", measure, "rank"
    )


def period_store_top(store_rows: DataFrame, measure: str, n: int, roster: DataFrame | None = None) -> DataFrame:
    """Per store top N of the measure summed over the given days' rows.

    ``roster`` (one ``store_id`` column) keeps only stores with a price file on
    the end day; it is applied before ranking, which changes no store's list.
    """
    _check_measure(measure)
    sums = sum_by(store_rows, ["store_id", "product_id"], measure)
    if roster is not None:
        sums = sums.join(roster, "store_id", "left_semi")
    return top_n(sums, ["store_id"], measure, n).select("store_id", "product_id", measure, "rank")


def period_global_top(global_rows: DataFrame, measure: str, n: int) -> DataFrame:
    """Chain-wide top N of the measure summed by product over the given days' rows."""
    _check_measure(measure)
    return top_n(sum_by(global_rows, ["product_id"], measure), [], measure, n).select(
        "product_id", measure, "rank"
    )


def window_days(end_day: str | dt.date, period: int) -> list[dt.date]:
    """The P calendar days ending on ``end_day``, both ends included."""
    if period < 1:
        raise ValueError("the period P must be at least 1 day")
    end = as_date(end_day)
    return [end - dt.timedelta(days=k) for k in range(period - 1, -1, -1)]


def week_change(facts: DataFrame, later_days: Iterable[dt.date]) -> DataFrame:
    """Each store's and product's totals of the given days beside those of the days a week before each.

    A product sold in only one of the weeks has a row too; a side with nothing to sum is null,
    and counts as 0 in the change of turnover.
    """
    later = [as_date(d) for d in later_days]
    now, before = F.col("day").isin(later), F.col("day").isin([d - dt.timedelta(days=7) for d in later])
    side = lambda given, measure: F.sum(F.when(given, F.col(measure)))
    return (
        facts.where(now | before)
        .groupBy("store_id", "product_id")
        .agg(
            side(now, "qty").alias("qty"),
            side(before, "qty").alias("prev_qty"),
            side(now, "turnover").alias("turnover"),
            side(before, "turnover").alias("prev_turnover"),
        )
        .withColumn(
            "turnover_change",
            (F.coalesce("turnover", F.lit(0)) - F.coalesce("prev_turnover", F.lit(0))).cast("decimal(38,2)"),
        )
    )


@dataclass(frozen=True)
class ReportSet:
    """The eight reports of one end day, each a lazy DataFrame."""

    daily_store_qty: DataFrame
    daily_store_turnover: DataFrame
    daily_global_qty: DataFrame
    daily_global_turnover: DataFrame
    period_store_qty: DataFrame
    period_store_turnover: DataFrame
    period_global_qty: DataFrame
    period_global_turnover: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in REPORT_NAMES]


def cascade_reports(window_facts: DataFrame, day: str | dt.date, n: int, roster: DataFrame) -> ReportSet:
    """All eight published reports of ``day`` from the uncut facts of the window's valid days.

    The daily lists are computed for every window day in one pass (ranked per
    store and day, then per day), and the period lists sum those cut lists.
    """
    d = as_date(day)
    parts = {}
    for m in ("qty", "turnover"):
        store_lists = daily_store_top(window_facts, m, n)
        global_lists = daily_global_top(store_lists, m, n)
        parts[f"daily_store_{m}"] = store_lists.where(F.col("day") == F.lit(d))
        parts[f"daily_global_{m}"] = global_lists.where(F.col("day") == F.lit(d))
        parts[f"period_store_{m}"] = period_store_top(store_lists, m, n, roster)
        parts[f"period_global_{m}"] = period_global_top(global_lists, m, n)
    return ReportSet(**parts)


def exact_reports(window_facts: DataFrame, day: str | dt.date, n: int, roster: DataFrame) -> dict[str, DataFrame]:
    """The exact counterparts of the three cascaded report kinds, per measure."""
    d = as_date(day)
    out = {}
    for m in ("qty", "turnover"):
        out[f"daily_global_{m}"] = daily_global_top(window_facts.where(F.col("day") == F.lit(d)), m, n)
        out[f"period_store_{m}"] = period_store_top(window_facts, m, n, roster)
        out[f"period_global_{m}"] = period_global_top(window_facts, m, n)
    return out


def list_gap(cut: DataFrame, exact: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Per list, the products in both versions (``overlap``) and those only the exact one has (``missing``).

    Lists are told apart by ``keys``; a key that the lists lack is null.
    """
    keys = list(keys)

    def side(df: DataFrame, is_exact: bool) -> DataFrame:
        found = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in keys]
        return df.select(*found, "product_id", F.lit(not is_exact).alias("in_cut"), F.lit(is_exact).alias("in_exact"))

    both = side(cut, False).unionByName(side(exact, True)).groupBy(*keys, "product_id")
    return both.agg(F.max("in_cut").alias("in_cut"), F.max("in_exact").alias("in_exact")).groupBy(*keys).agg(
        F.count_if(F.col("in_exact") & F.col("in_cut")).alias("overlap"),
        F.count_if(F.col("in_exact") & ~F.col("in_cut")).alias("missing"),
    )


def to_report_rows(name: str, df: DataFrame) -> DataFrame:
    """One report in the long form shared by all eight: report, store_id, rank, product_id, qty, turnover.

    Daily store rows carry both measures of the fact; the others fill only the
    measure they rank.
    """
    cols = set(df.columns)
    return df.select(
        F.lit(name).alias("report"),
        (F.col("store_id") if "store_id" in cols else F.lit(None).cast("string")).alias("store_id"),
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        (F.col("qty") if "qty" in cols else F.lit(None).cast("bigint")).alias("qty"),
        (F.col("turnover") if "turnover" in cols else F.lit(None).cast("decimal(38,2)")).alias("turnover"),
    )


def rolling_sum(rows: DataFrame, keys: Iterable[str], measure: str, period: int, end_days: Iterable[dt.date]) -> DataFrame:
    """Sum a measure over the P-day window ending on each end day, in one pass.

    The rows of a key are brought together once, in the order of their days. A row then
    gives the totals of the end days from its own up to the next row's day, at most P of
    them: the window that ends k days later reaches back P-1-k days from the row's day.
    """
    keys = list(keys)
    ends = sorted(as_date(e) for e in end_days)
    by_day = Window.partitionBy(*keys).orderBy("day_number")
    totals = [F.sum(measure).over(by_day.rangeBetween(k + 1 - period, 0)) for k in range(period)]
    found = (
        rows.select(*keys, measure, "day", F.unix_date("day").alias("day_number"))
        .withColumns({"totals": F.array(*totals), "next_number": F.lead("day_number").over(by_day)})
        .select(*keys, "day", "day_number", "next_number", F.posexplode("totals").alias("later", measure))
        .where(F.col("next_number").isNull() | (F.col("day_number") + F.col("later") < F.col("next_number")))
    )
    return found.select(F.date_add("day", F.col("later")).alias("end_day"), *keys, measure).where(F.col("end_day").isin(ends))
