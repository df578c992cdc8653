"""The daily job and its history tools, writing to one warehouse folder.

``DailyRun`` is bound to a warehouse (see ``shelfrank.sinks.tables`` for the
layout). A day is processed as: validate the batch (nothing is written when
it fails), store the day's priced facts, publish the four daily reports from
the stored facts of D, then the four period reports from the stored facts of
the trailing window. Each step is one write job that replaces only that
day's folders, so a rerun after a stop or a correction gives the same files
as a single run, and a failure part-way leaves the other days untouched.

The module-level functions take the folder of input tables and build a fresh
warehouse under the session's shared folder unless one is given.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfrank.functions import as_date, day_digits
from shelfrank.operators.batches import OK, batch_audit, ok_days, raise_unless_ok, window_audit
from shelfrank.operators.facts import build_facts, price_lines_of, store_roster
from shelfrank.operators.reports import (
    REPORT_NAMES,
    daily_global_top,
    daily_store_top,
    period_global_top,
    period_store_top,
    window_days,
)
from shelfrank.plans.inputs import Inputs, latest_waiting_day, load_inputs, waiting_inputs
from shelfrank.plans.reports import DEFAULT_N, DEFAULT_PERIOD, NoHistory, rolling_tops
from shelfrank.schemas import FACTS, INBOX_FILE, REPORT_ROWS
from shelfrank.session import new_run_folder
from shelfrank.sinks import filesystem as fsys
from shelfrank.sinks.tables import REPAIRED, FactTable, MissingFacts, RejectedDays, ReportFolders, written

DAILY_REPORTS = REPORT_NAMES[:4]
PERIOD_REPORTS = REPORT_NAMES[4:]
OUTPUT_COLUMNS = ["report", "store_id", "rank", "product_id", "qty", "turnover"]


def stored_form(name: str, df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One report in the stored long form: rank, product_id, n_tx, qty, turnover, report, store_id.

    Daily store rows keep every measure of the fact; the other reports fill
    only the measure they rank.
    """
    cols = set(df.columns)

    def pick(c, t):
        return (F.col(c) if c in cols else F.lit(None).cast(t)).alias(c)

    return df.select(
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        pick("n_tx", "bigint"),
        pick("qty", "bigint"),
        pick("turnover", "decimal(38,2)"),
        F.lit(name).alias("report"),
        pick("store_id", "string"),
        *keep,
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_lists_once(facts: DataFrame, n: int) -> dict[str, DataFrame]:
    """The stores' cut daily lists by measure, ranked once and written.

    Chain-wide and period lists are summed from them, so none ranks the facts again.
    """
    lists = _union([daily_store_top(facts, m, n).withColumn("measure", F.lit(m)) for m in ("qty", "turnover")])
    stored = written(lists, "daily-lists")
    return {m: stored.where(F.col("measure") == F.lit(m)).drop("measure") for m in ("qty", "turnover")}


class DailyRun:
    """Daily facts and reports of one warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str, inputs: Inputs):
        self.spark = spark
        self.warehouse = warehouse
        self.inputs = inputs
        self.facts = FactTable(spark, warehouse)
        self.reports = ReportFolders(spark, warehouse)
        self.rejected = RejectedDays(spark, warehouse)
        # Days and N whose daily reports were published by this object from the facts stored now.
        self.listed: set[tuple[dt.date, int]] = set()

    # --- facts -------------------------------------------------------------
    def store_facts(self, days: Iterable, built: FactTable | None = None) -> None:
        """Store the facts of already validated days in one job, built from the inputs or taken from ``built``."""
        days = sorted({as_date(d) for d in days})
        if days:
            facts = build_facts(self.inputs.sales, self.inputs.prices, days) if built is None else built.read(days)
            self.listed = {(d, n) for d, n in self.listed if d not in days}
            self.facts.write_days(facts, days)
            self.rejected.record({d: OK for d in self.rejected.verdicts().keys() & set(days)})

    def build_ahead(self, days: list[dt.date]) -> FactTable:
        """The facts of already validated days in a table of their own, to be stored day by day.

        The inputs are read once for all days. Later runs need only the names of the price files, for
        their rosters, so these take the place of the price lines.
        """
        built = FactTable(self.spark, new_run_folder(self.spark, "built-ahead"))
        built.write_days(build_facts(self.inputs.sales, self.inputs.prices, days), days)
        lines = price_lines_of(self.inputs.prices, days)
        names = written(lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines")), "price-files")
        self.inputs = replace(self.inputs, prices=names)
        return built

    def stored_days(self, days: Iterable) -> list[dt.date]:
        """The days among ``days`` whose facts are stored and whose batch did not fail since."""
        stored = self.facts.stored_days(days)
        failed = self.rejected.days() if stored else set()
        return [d for d in stored if d not in failed]

    def reject(self, found: dict[dt.date, str]) -> None:
        """Record the failing days and empty the facts that an earlier, valid batch left for them."""
        failed = {d: v for d, v in found.items() if v != OK}
        self.listed = {(d, n) for d, n in self.listed if d not in failed}
        self.rejected.record(failed)
        for d in self.facts.stored_days(failed):
            self.facts.write_day(self.spark.createDataFrame([], FACTS), d)

    def audit_window(self, day=None, period: int = 1):
        """``window_audit`` of the inputs; earlier days whose batch fails by now lose their stored facts.

        Days without input lines keep their facts, as their files may be archived, and so do repaired days.
        The day itself is left to the caller, which stops when its batch fails.
        """
        d, rows = window_audit(self.inputs.sales, day, period)
        known = self.rejected.verdicts()
        bad = {x: r["verdict"] for x, r in rows.items() if x != d and r is not None and r["verdict"] != OK}
        self.reject({x: v for x, v in bad.items() if known.get(x) not in (v, REPAIRED)})
        return d, rows

    def build_facts(self, day=None) -> dt.date:
        """Validate day D's batch, then store its facts, replacing only D; returns D."""
        d, rows = window_audit(self.inputs.sales, day, 1)
        raise_unless_ok(d, rows[d])
        self.store_facts([d])
        return d

    def backfill_facts(self) -> dict[dt.date, str]:
        """Store the facts of every valid day of the log in one job; record the failing days."""
        found = {r["day"]: r["verdict"] for r in batch_audit(self.inputs.sales, self.inputs.inbox).collect()}
        self.store_facts(d for d, v in found.items() if v == OK)
        self.reject(found)
        return found

    # --- reports -----------------------------------------------------------
    def publish_daily(self, day, n: int = DEFAULT_N) -> None:
        """Write D's four daily reports, computed from its stored facts, in one job."""
        d = as_date(day)
        if not self.stored_days([d]):
            raise MissingFacts(f"no stored facts for {d.isoformat()}")
        parts = []
        for m, store_list in daily_lists_once(self.facts.read([d]), n).items():
            parts.append(stored_form(f"daily_store_{m}", store_list))
            parts.append(stored_form(f"daily_global_{m}", daily_global_top(store_list, m, n)))
        self.reports.write("daily", _union(parts), d, n)
        self.listed.add((d, n))

    def daily_lists(self, days: list[dt.date], measure: str, n: int) -> tuple[DataFrame, DataFrame]:
        """The cut store lists and chain-wide lists of the given days.

        Those that this object has just published are read back; only the other days' facts are ranked.
        """
        known = [d for d in days if (d, n) in self.listed]
        store_lists = daily_store_top(self.facts.read([d for d in days if d not in known]), measure, n)
        global_lists = daily_global_top(store_lists, measure, n)
        if not known:
            return store_lists, global_lists
        rows = self.reports.read("daily", known, n)
        both = []
        for scope, fresh in (("store", store_lists), ("global", global_lists)):
            published = rows.where(F.col("report") == F.lit(f"daily_{scope}_{measure}")).select(fresh.columns)
            both.append(published if len(known) == len(days) else published.unionByName(fresh))
        return both[0], both[1]

    def publish_period(self, day, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> None:
        """Write the four period reports ending D from the stored facts of the window, in one job."""
        d = as_date(day)
        days = self.stored_days(window_days(d, period))
        if not days:
            raise NoHistory(f"no stored facts in the {period} days ending {d.isoformat()}")
        roster = store_roster(self.inputs.prices, d)
        parts = []
        for m in ("qty", "turnover"):
            store_lists, global_lists = self.daily_lists(days, m, n)
            parts.append(stored_form(f"period_store_{m}", period_store_top(store_lists, m, n, roster)))
            parts.append(stored_form(f"period_global_{m}", period_global_top(global_lists, m, n)))
        self.reports.write("period", _union(parts), d, n, period)

    def publish_days(self, days: Iterable, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD) -> list[dt.date]:
        """Write all eight reports of each day that has stored facts, in two jobs; returns these days."""
        ends = self.stored_days({as_date(d) for d in days})
        if not ends:
            return []
        facts = self.facts.read(self.stored_days({x for e in ends for x in window_days(e, period)}))
        found: dict[str, list[DataFrame]] = {"daily": [], "period": []}
        for m, store_lists in daily_lists_once(facts, n).items():
            for scope, rows in (("store", store_lists), ("global", daily_global_top(store_lists, m, n))):
                found["daily"].append(stored_form(f"daily_{scope}_{m}", rows.where(F.col("day").isin(ends)), keep=["day"]))
                lists = rolling_tops(rows, self.inputs.prices, ends, m, scope, n, period)
                found["period"].append(stored_form(f"period_{scope}_{m}", lists.withColumnRenamed("end_day", "day"), keep=["day"]))
        self.reports.write_days("daily", _union(found["daily"]), ends, n)
        self.reports.write_days("period", _union(found["period"]), ends, n, period)
        return ends

    def run(self, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, fill_history: bool = True) -> dt.date:
        """The daily job: facts, four daily and four period reports of D; returns D.

        With ``fill_history``, valid window days that have no stored facts yet
        are built in the same write as D (catching up missed runs).
        """
        d, rows = self.audit_window(day, period)
        raise_unless_ok(d, rows[d])
        build = [d]
        if fill_history:
            stored = set(self.stored_days(rows))
            build += [x for x in ok_days(rows) if x != d and x not in stored]
        self.store_facts(build)
        self.publish_daily(d, n)
        self.publish_period(d, n, period)
        return d

    # --- reading back ------------------------------------------------------
    def report_rows(self, days: Iterable, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, kinds=("daily", "period")) -> DataFrame:
        """Published reports of the given days: day, report, store_id, rank, product_id, qty, turnover."""
        days = sorted({as_date(d) for d in days})
        parts = [self.reports.read(kind, days, n, period) for kind in kinds]
        return _union(parts).select("day", *OUTPUT_COLUMNS)


def no_report_rows(spark: SparkSession) -> DataFrame:
    """No report rows: every day of the log failed its check."""
    schema = StructType([StructField("day", DateType()), *[f for f in REPORT_ROWS.fields]])
    return spark.createDataFrame([], schema)


def _run(spark, tables_dir, warehouse, label) -> DailyRun:
    return DailyRun(spark, warehouse or new_run_folder(spark, label), load_inputs(spark, tables_dir))


def build_daily_facts(spark: SparkSession, tables_dir: str, day=None, warehouse: str | None = None) -> DataFrame:
    """Validate day D's sales batch and store its priced facts; return the stored rows."""
    job = _run(spark, tables_dir, warehouse, "facts")
    return job.facts.read([job.build_facts(day)])


def publish_daily_reports(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N, warehouse: str | None = None) -> DataFrame:
    """Store D's facts when missing, then write and return its four daily reports."""
    job = _run(spark, tables_dir, warehouse, "daily")
    d, rows = window_audit(job.inputs.sales, day, 1)
    if not job.stored_days([d]):
        raise_unless_ok(d, rows[d])
        job.store_facts([d])
    job.publish_daily(d, n)
    return job.report_rows([d], n, kinds=("daily",)).drop("day")


def publish_period_reports(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """Write and return the four period reports ending D, from stored facts of the window.

    Valid window days without stored facts are built first, in one job.
    """
    job = _run(spark, tables_dir, warehouse, "period")
    d, rows = job.audit_window(day, period)
    if rows[d] is not None:
        job.reject({d: rows[d]["verdict"]})
    stored = set(job.stored_days(rows))
    job.store_facts(x for x in ok_days(rows) if x not in stored)
    job.publish_period(d, n, period)
    return job.report_rows([d], n, period, kinds=("period",)).drop("day")


def run_day(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, warehouse: str | None = None,
            inbox_dirs: Iterable[str] = (), archive_dir: str | None = None) -> DataFrame:
    """The daily entry point: D's facts and all eight reports, replacing an earlier run of D.

    With an archive folder, D's input files then leave the inbox folders.
    """
    job = _run(spark, tables_dir, warehouse, "run")
    d = job.run(day, n, period)
    if archive_dir:
        archive_inputs(spark, inbox_dirs, archive_dir, d)
    return job.report_rows([d], n, period).drop("day")


def backfill_daily_facts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the facts of every valid day of the sales log in one job; failing days are recorded."""
    job = _run(spark, tables_dir, warehouse, "backfill")
    job.backfill_facts()
    return job.facts.read()


def rerun_day(spark: SparkSession, tables_dir: str, days: Iterable | None = None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """Backfill every valid day, then rerun the given days (default: the latest valid day and
    the first valid day of its window); return the whole stored fact table afterwards."""
    job = _run(spark, tables_dir, warehouse, "rerun")
    found = job.backfill_facts()
    if days is None:
        good = [d for d, v in found.items() if v == OK]
        if not good:
            raise MissingFacts("no valid day in the sales log to rerun")
        last = max(good)
        days = sorted({last, min(d for d in good if d > last - dt.timedelta(days=period))}, reverse=True)
    for d in days:
        job.run(as_date(d), n, period, fill_history=False)
    return job.facts.read()


def backfill_daily_reports(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N, warehouse: str | None = None) -> DataFrame:
    """Publish the four daily reports of every valid day at once, as a history rebuild.

    Facts of all valid days are stored in one job; the four daily reports of
    all days are then ranked in one pass and written, partitioned by day, in
    one more job.
    """
    job = _run(spark, tables_dir, warehouse, "backfill-reports")
    found = job.backfill_facts()
    good = sorted(d for d, v in found.items() if v == OK)
    if not good:
        return no_report_rows(spark)
    parts = []
    for m, store_lists in daily_lists_once(job.facts.read(good), n).items():
        global_lists = daily_global_top(store_lists, m, n)
        for name, rows in ((f"daily_store_{m}", store_lists), (f"daily_global_{m}", global_lists)):
            parts.append(stored_form(name, rows, keep=["day"]))
    job.reports.write_days("daily", _union(parts), good, n)
    return job.report_rows(good, n, kinds=("daily",))


def replay_days(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """Run the daily job day after day over the whole span.

    Each day's period reports read only the history stored by the earlier
    runs; failing days are recorded and skipped without stopping the replay.
    The inputs are read once for all days: their facts wait in a table of their
    own, from which each run stores those of its day.
    """
    job = _run(spark, tables_dir, warehouse, "replay")
    found = {r["day"]: r["verdict"] for r in batch_audit(job.inputs.sales, job.inputs.inbox).collect()}
    job.reject(found)
    good = sorted(d for d, v in found.items() if v == OK)
    if not good:
        return no_report_rows(spark)
    built = job.build_ahead(good)
    for d in good:
        job.store_facts([d], built)
        job.publish_daily(d, n)
        job.publish_period(d, n, period)
    return job.report_rows(good, n, period)


def export_report_files(spark: SparkSession, tables_dir: str, day=None, n: int = DEFAULT_N, period: int = DEFAULT_PERIOD,
                        out_dir: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Run day D and publish its eight reports as pipe-delimited files named for the
    chain's downstream tools, one per store and report; return each file's row count."""
    from shelfrank.sinks.report_files import write_report_files

    job = _run(spark, tables_dir, warehouse, "export")
    d = job.run(day, n, period)
    stored = _union([job.reports.read(kind, [d], n, period) for kind in ("daily", "period")])
    target = out_dir or f"{job.warehouse}/files"
    return write_report_files(spark, stored, store_roster(job.inputs.prices, d), target, d, n, period)


def archive_inputs(spark: SparkSession, inbox_dirs: Iterable[str], archive_dir: str, day) -> DataFrame:
    """Move every sales and price file of day D out of the inbox folders; list what moved.

    Call it only after every report of D is written. Files are moved (renamed),
    never deleted or replaced, to below ``<archive_dir>/day=<D>/``. The list of files
    is written first, so ``finish_archiving`` can complete a move that was cut off.
    """
    digits = day_digits(day)
    kinds = (f"transactions_{digits}*.data", f"reference_prod-?*_{digits}.data")
    found = [path for folder in inbox_dirs for glob in kinds for path in fsys.matching(spark, f"{folder.rstrip('/')}/{glob}")]
    folder = f"{archive_dir.rstrip('/')}/day={as_date(day).isoformat()}"
    if found:
        plan = f"{folder}/_moving-{uuid.uuid4().hex}"
        fsys.write_text(spark, plan, "\n".join(found))
        _move_planned(spark, plan, found)
    names = sorted({path.rsplit("/", 1)[1] for path in found})
    rows = [(name, "transaction" if name.startswith("transactions_") else "referential") for name in names]
    return spark.createDataFrame(rows, StructType(INBOX_FILE.fields[:2]))


def _move_planned(spark: SparkSession, plan: str, paths: list[str]) -> None:
    folder, name = plan.rsplit("/", 1)
    fsys.move_into(spark, paths, folder)
    fsys.replace(spark, plan, f"{folder}/{name.replace('_moving-', '_moved-')}")


def finish_archiving(spark: SparkSession, archive_dir: str) -> None:
    """Move the files that a stopped run had still to archive, before they pass for a whole batch.

    Their day's reports are complete, as archiving starts only then.
    """
    for plan in fsys.matching(spark, f"{archive_dir.rstrip('/')}/day=*/_moving-*"):
        _move_planned(spark, plan, [path for path in fsys.read_text(spark, plan).split("\n") if fsys.exists(spark, path)])


def run_waiting_files(spark: SparkSession, inbox_dirs: Iterable[str], archive_dir: str, day=None, n: int = DEFAULT_N,
                      period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """The daily job over the delimited files waiting in inbox folders; list the files it archived.

    D's files leave the inbox only after its facts and all eight reports are
    written. When the batch check or a write fails, every file stays.
    """
    folders = list(inbox_dirs)
    finish_archiving(spark, archive_dir)
    job = DailyRun(spark, warehouse or new_run_folder(spark, "run"), waiting_inputs(spark, folders))
    d = latest_waiting_day(job.inputs.sales) if day is None else day
    return archive_inputs(spark, folders, archive_dir, job.run(d, n, period))


def run_waiting_days(spark: SparkSession, inbox_dirs: Iterable[str], archive_dir: str, day=None, n: int = DEFAULT_N,
                     period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """Work through the waiting files of D's window, day by day; return D's eight reports.

    Each valid day's facts and reports are written before its files leave the inbox for
    the archive, and the next day finds them as history. A failing day stores nothing,
    keeps its files and doesn't stop the others, except for D itself, whose error is raised
    at the end. Run again after a stop, with the same day and warehouse, the job goes on
    with the days whose files still wait.
    """
    folders = list(inbox_dirs)
    warehouse = warehouse or new_run_folder(spark, "run")
    finish_archiving(spark, archive_dir)
    job = DailyRun(spark, warehouse, waiting_inputs(spark, folders))
    sales = job.inputs.sales
    d, rows = window_audit(sales, latest_waiting_day(sales) if day is None else day, period)
    good = ok_days(rows)
    # The files are read for all days at once, before the first of them moves.
    built = job.build_ahead(good) if good else None
    for x, row in sorted(rows.items()):
        if row is None:
            continue
        if row["verdict"] != OK:
            job.reject({x: row["verdict"]})
            continue
        job.store_facts([x], built)
        job.publish_daily(x, n)
        job.publish_period(x, n, period)
        archive_inputs(spark, folders, archive_dir, x)
    if rows[d] is not None or not job.stored_days([d]):
        raise_unless_ok(d, rows[d])
    return job.report_rows([d], n, period).drop("day")


def forecast_daily_qty(spark: SparkSession, tables_dir: str, day=None, weeks: int = 4, horizon: int = 7,
                       warehouse: str | None = None) -> DataFrame:
    """Forecast the coming week's daily quantity per store and product from stored facts.

    The valid days of the trailing ``weeks`` weeks are stored first when
    missing; the forecast then reads only those days' fact partitions.
    """
    from shelfrank.operators.forecast import weekday_forecast

    job = _run(spark, tables_dir, warehouse, "forecast")
    d, rows = window_audit(job.inputs.sales, day, 7 * weeks)
    good = ok_days(rows)
    if not good:
        raise NoHistory(f"no valid day in the {7 * weeks} days ending {d.isoformat()}")
    stored = set(job.stored_days(good))
    job.store_facts(x for x in good if x not in stored)
    return weekday_forecast(spark, job.facts.read(good), good, d, horizon)


def stored_window(spark: SparkSession, tables_dir: str, day=None, period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """Facts of the trailing window read from the fact table, building missing valid days first."""
    job = _run(spark, tables_dir, warehouse, "history")
    d, rows = job.audit_window(day, period)
    if rows[d] is not None:
        job.reject({d: rows[d]["verdict"]})
    good = ok_days(rows)
    if not good:
        raise NoHistory(f"no valid day in the {period} days ending {d.isoformat()}")
    stored = set(job.stored_days(good))
    job.store_facts(x for x in good if x not in stored)
    return job.facts.read(job.stored_days(window_days(d, period)))
