"""Best-seller reports computed straight from the input tables.

Each function reads the tables of one folder, validates the days it needs
(a small aggregate whose result is one row per day), builds the priced facts
of the valid days in the same plan, and returns the ranked list. The writing
daily jobs in ``shelfrank.plans.runs`` produce the same rows from stored facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import as_date
from shelfrank.operators.batches import OK, batch_audit, ok_days, raise_unless_ok, window_audit
from shelfrank.operators.facts import build_facts, price_file_stores, store_roster
from shelfrank.operators.reports import (
    cascade_reports,
    daily_global_top,
    daily_store_top,
    exact_reports,
    list_gap,
    period_global_top,
    period_store_top,
    rolling_sum,
    week_change,
    window_days,
)
from shelfrank.operators.ranking import sum_by, top_n
from shelfrank.plans.inputs import Inputs, load_inputs, resolve_day, sales_days

DEFAULT_N = 100
DEFAULT_PERIOD = 7


class NoHistory(ValueError):
    """No day of a trailing window has valid facts."""


def checked_day(inputs: Inputs, day) -> dt.date:
    """Resolve the day (latest sales day when None) and require its batch to pass."""
    d, rows = window_audit(inputs.sales, day, 1)
    raise_unless_ok(d, rows[d])
    return d


def checked_window(inputs: Inputs, day, period: int, require_day: bool = False) -> tuple[dt.date, list[dt.date]]:
    """Resolve the end day and the valid days of its P-day window in one audit job.

    Fails when no window day is valid (or, with ``require_day``, when the end
    day itself fails).
    """
    d, rows = window_audit(inputs.sales, day, period)
    if require_day:
        raise_unless_ok(d, rows[d])
    good = ok_days(rows)
    if not good:
        raise NoHistory(f"no valid day in the {period} days ending {d.isoformat()}")
    return d, good


def window_facts(inputs: Inputs, day, period: int) -> tuple[DataFrame, list[dt.date]]:
    """Priced facts of the valid days among the P days ending ``day``.

    Days whose batch fails are skipped; if none is valid the job fails.
    """
    _, good = checked_window(inputs, day, period)
    return build_facts(inputs.sales, inputs.prices, good), good


def _daily(spark, tables_dir, day, n, measure, scope, exact=False):
    inputs = load_inputs(spark, tables_dir)
    d = checked_day(inputs, day)
    facts = build_facts(inputs.sales, inputs.prices, [d])
    if scope == "store":
        return daily_store_top(facts, measure, n)
    rows = facts if exact else daily_store_top(facts, measure, n)
    return daily_global_top(rows, measure, n)


def _period(spark, tables_dir, day, n, period, measure, scope, exact=False):
    inputs = load_inputs(spark, tables_dir)
    d, good = checked_window(inputs, day, period)
    facts = build_facts(inputs.sales, inputs.prices, good)
    if scope == "store":
        rows = facts if exact else daily_store_top(facts, measure, n)
        return period_store_top(rows, measure, n, store_roster(inputs.prices, d))
    rows = facts if exact else daily_global_top(daily_store_top(facts, measure, n), measure, n)
    return period_global_top(rows, measure, n)


def daily_store_top_qty(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N) -> DataFrame:
    """Each store's top N products of the day by units sold, with all fact columns."""
    return _daily(spark, tables_dir, day, n, "qty", "store")


def daily_store_top_turnover(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N) -> DataFrame:
    """Each store's top N products of the day by turnover, with all fact columns."""
    return _daily(spark, tables_dir, day, n, "turnover", "store")


def daily_global_top_qty(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N) -> DataFrame:
    """Chain-wide top N of the day by units, summed from the stores' cut daily lists."""
    return _daily(spark, tables_dir, day, n, "qty", "global")


def daily_global_top_turnover(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N) -> DataFrame:
    """Chain-wide top N of the day by turnover, summed from the stores' cut daily lists."""
    return _daily(spark, tables_dir, day, n, "turnover", "global")


def period_store_top_qty(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Each store's top N by units over the P days ending the day, from cut daily store lists."""
    return _period(spark, tables_dir, day, n, period, "qty", "store")


def period_store_top_turnover(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Each store's top N by turnover over the P days ending the day, from cut daily store lists."""
    return _period(spark, tables_dir, day, n, period, "turnover", "store")


def period_global_top_qty(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Chain-wide top N by units over the period, from the cut daily chain-wide lists."""
    return _period(spark, tables_dir, day, n, period, "qty", "global")


def period_global_top_turnover(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Chain-wide top N by turnover over the period, from the cut daily chain-wide lists."""
    return _period(spark, tables_dir, day, n, period, "turnover", "global")


def exact_daily_global_top_qty(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N) -> DataFrame:
    """True chain-wide top N of the day by units, from every store's uncut facts."""
    return _daily(spark, tables_dir, day, n, "qty", "global", exact=True)


def exact_daily_global_top_turnover(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N) -> DataFrame:
    """True chain-wide top N of the day by turnover, from every store's uncut facts."""
    return _daily(spark, tables_dir, day, n, "turnover", "global", exact=True)


def exact_period_store_top_qty(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """True per-store top N by units over the period, from uncut daily facts."""
    return _period(spark, tables_dir, day, n, period, "qty", "store", exact=True)


def exact_period_store_top_turnover(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """True per-store top N by turnover over the period, from uncut daily facts."""
    return _period(spark, tables_dir, day, n, period, "turnover", "store", exact=True)


def exact_period_global_top_qty(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """True chain-wide top N by units over the period, from uncut facts of all stores."""
    return _period(spark, tables_dir, day, n, period, "qty", "global", exact=True)


def exact_period_global_top_turnover(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """True chain-wide top N by turnover over the period, from uncut facts of all stores."""
    return _period(spark, tables_dir, day, n, period, "turnover", "global", exact=True)


def cascade_gap(spark, tables_dir, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """How far each cascaded list strays from the true top N: overlap and missing products.

    One row per report kind and list (per store for store lists, one row with a
    null store for chain-wide lists).
    """
    from shelfrank.plans.runs import DailyRun
    from shelfrank.session import new_run_folder

    inputs = load_inputs(spark, tables_dir)
    d, good = checked_window(inputs, day, period, require_day=True)
    # Fourteen lists read the same facts: store them once and rank from the table.
    job = DailyRun(spark, new_run_folder(spark, "gap"), inputs)
    job.store_facts(good)
    facts = job.facts.read(good)
    roster = store_roster(inputs.prices, d)
    cascade = cascade_reports(facts, d, n, roster)
    exact = exact_reports(facts, d, n, roster)
    parts = []
    for name, exact_df in exact.items():
        cut = getattr(cascade, name)
        parts.append(list_gap(cut, exact_df, ["store_id"]).select(F.lit(name).alias("report"), "store_id", "overlap", "missing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def single_store_reports(spark, tables_dir, store: str = "hyp_central_01", day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> DataFrame:
    """One store's four reports of the day (daily and period, by units and turnover).

    Ranks and totals are those of the chain-wide run; the store is selected
    last.
    """
    from shelfrank.operators.reports import to_report_rows

    inputs = load_inputs(spark, tables_dir)
    d, good = checked_window(inputs, day, period, require_day=True)
    facts = build_facts(inputs.sales, inputs.prices, good)
    reports = cascade_reports(facts, d, n, store_roster(inputs.prices, d))
    rows = None
    for name in ("daily_store_qty", "daily_store_turnover", "period_store_qty", "period_store_turnover"):
        part = to_report_rows(name, getattr(reports, name)).where(F.col("store_id") == F.lit(store))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def top_list_changes(spark, tables_dir, day=None, n: int = DEFAULT_N) -> DataFrame:
    """Products that entered or left each store's daily quantity top N since the previous valid day."""
    inputs = load_inputs(spark, tables_dir)
    latest = resolve_day(inputs.sales, day)
    span = (latest - min([latest, *sales_days(inputs.sales)])).days + 1
    d, good = checked_window(inputs, latest, span, require_day=True)
    previous = max((x for x in good if x < d), default=None)
    days = [d] if previous is None else [previous, d]
    lists = daily_store_top(build_facts(inputs.sales, inputs.prices, days), "qty", n)
    now = lists.where(F.col("day") == F.lit(d)).select("store_id", "product_id", F.lit(True).alias("now"))
    before = lists.where(F.col("day") != F.lit(d)).select("store_id", "product_id", F.lit(True).alias("before"))
    both = now.join(before, ["store_id", "product_id"], "full_outer")
    return both.where(F.col("now").isNull() | F.col("before").isNull()).select(
        "store_id", "product_id", F.when(F.col("now"), F.lit("entered")).otherwise(F.lit("left")).alias("change")
    )


def week_over_week(spark, tables_dir, day=None) -> DataFrame:
    """Each product's sales per store in the week ending the day and in the week before, like for like.

    Every day is compared with the same weekday a week earlier. When either of the two has
    no facts, say because its batch failed, both are left out.
    """
    from shelfrank.sinks.tables import written

    inputs = load_inputs(spark, tables_dir)
    d, rows = window_audit(inputs.sales, day, 14)
    week, good = dt.timedelta(days=7), set(ok_days(rows))
    later = [x for x in window_days(d, 7) if {x, x - week} <= good]
    # Facts are read twice: for the days that have any, and for the totals.
    facts = written(build_facts(inputs.sales, inputs.prices, [y for x in later for y in (x - week, x)]), "two-weeks")
    traded = {r["day"] for r in facts.select("day").distinct().collect()}
    return week_change(facts, [x for x in later if {x, x - week} <= traded])


def product_store_coverage(spark, tables_dir, day=None, n: int = DEFAULT_N) -> DataFrame:
    """For each product in any store's daily quantity top N: how many stores list it and its best rank."""
    lists = daily_store_top_qty(spark, tables_dir, day, n)
    return lists.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stores"), F.min("rank").cast("int").alias("best_rank")
    )


def _rolling_days(inputs: Inputs, period: int, first=None, last=None) -> tuple[list[dt.date], list[dt.date]]:
    """The valid end days of the span, and every valid day that lies in one of their windows."""
    valid = sorted(r["day"] for r in batch_audit(inputs.sales).where(F.col("verdict") == OK).collect())
    ends = [x for x in valid if (first is None or x >= as_date(first)) and (last is None or x <= as_date(last))]
    if not ends:
        raise NoHistory("no valid day in the span")
    # The P-1 days before the span count too.
    reach = {x for e in ends for x in window_days(e, period)}
    return ends, [x for x in valid if x in reach]


def rolling_lists(facts: DataFrame, prices: DataFrame, ends: list[dt.date], measure: str, scope: str, n: int, period: int, exact: bool = False) -> DataFrame:
    """The period top N of every end day, from cut daily lists or, if ``exact``, from uncut facts."""
    rows = facts if exact else daily_store_top(facts, measure, n)
    if scope == "global":
        rows = sum_by(rows, ["product_id", "day"], measure) if exact else daily_global_top(rows, measure, n)
    return rolling_tops(rows, prices, ends, measure, scope, n, period)


def rolling_tops(rows: DataFrame, prices: DataFrame, ends: list[dt.date], measure: str, scope: str, n: int, period: int) -> DataFrame:
    """The period top N of every end day, summed from rows per store (or chain-wide), product and day."""
    if scope == "store":
        sums = rolling_sum(rows, ["store_id", "product_id"], measure, period, ends)
        roster = price_file_stores(prices).withColumnRenamed("day", "end_day")
        sums = sums.join(roster, ["end_day", "store_id"], "left_semi")
        return top_n(sums, ["end_day", "store_id"], measure, n).select("end_day", "store_id", "product_id", measure, "rank")
    sums = rolling_sum(rows, ["product_id"], measure, period, ends)
    return top_n(sums, ["end_day"], measure, n).select("end_day", "product_id", measure, "rank")


def _rolling(spark, tables_dir, measure, scope, n, period, first=None, last=None):
    inputs = load_inputs(spark, tables_dir)
    ends, history = _rolling_days(inputs, period, first, last)
    return rolling_lists(build_facts(inputs.sales, inputs.prices, history), inputs.prices, ends, measure, scope, n, period)


def exact_rolling_gap(spark, tables_dir, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, first=None, last=None) -> DataFrame:
    """``cascade_gap`` of the period lists for every valid end day of the span, to follow the drift."""
    from shelfrank.plans.runs import DailyRun
    from shelfrank.session import new_run_folder

    inputs = load_inputs(spark, tables_dir)
    ends, history = _rolling_days(inputs, period, first, last)
    # Eight lists read the same facts: store them once and rank from the table.
    job = DailyRun(spark, new_run_folder(spark, "rolling-gap"), inputs)
    job.store_facts(history)
    facts = job.facts.read(history)
    out = None
    for scope in ("store", "global"):
        for m in ("qty", "turnover"):
            cut, exact = (rolling_lists(facts, inputs.prices, ends, m, scope, n, period, x) for x in (False, True))
            part = list_gap(cut, exact, ["end_day", "store_id"]).select(
                "end_day", F.lit(f"period_{scope}_{m}").alias("report"), "store_id", "overlap", "missing"
            )
            out = part if out is None else out.unionByName(part)
    return out


def rolling_period_store_top_qty(spark, tables_dir, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, first=None, last=None) -> DataFrame:
    """The per-store trailing-period quantity top N for every valid end day of the span."""
    return _rolling(spark, tables_dir, "qty", "store", n, period, first, last)


def rolling_period_global_top_turnover(spark, tables_dir, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, first=None, last=None) -> DataFrame:
    """The chain-wide trailing-period turnover top N for every valid end day of the span."""
    return _rolling(spark, tables_dir, "turnover", "global", n, period, first, last)


def rolling_period_global_top_qty(spark, tables_dir, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, first=None, last=None) -> DataFrame:
    """The chain-wide trailing-period quantity top N for every valid end day of the span."""
    return _rolling(spark, tables_dir, "qty", "global", n, period, first, last)


def rolling_period_store_top_turnover(spark, tables_dir, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, first=None, last=None) -> DataFrame:
    """The per-store trailing-period turnover top N for every valid end day of the span."""
    return _rolling(spark, tables_dir, "turnover", "store", n, period, first, last)
