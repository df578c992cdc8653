"""Exact best sellers of long trailing windows, from totals that move on day by day.

A 90-day window ending today differs from yesterday's by two days. ``TrailingTotals``
stores the totals of each end day and derives the next ones from them, reading only the
facts of the days that enter or leave.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shelfrank.functions import as_date
from shelfrank.operators.batches import OK
from shelfrank.operators.facts import price_file_stores
from shelfrank.operators.ranking import top_n
from shelfrank.operators.reports import window_days
from shelfrank.operators.trailing import COUNTS, add_up, fact_totals, measures
from shelfrank.plans.inputs import load_inputs
from shelfrank.plans.reports import DEFAULT_N, NoHistory
from shelfrank.plans.runs import DailyRun
from shelfrank.schemas import TURNOVER_TYPE
from shelfrank.session import new_run_folder
from shelfrank.sinks import filesystem as fsys
from shelfrank.sinks.tables import FactTable

TOTALS = StructType(
    [
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("sum_qty", LongType()),
        StructField("sum_turnover", TURNOVER_TYPE),
        *[StructField(c, LongType()) for c in COUNTS],
    ]
)


class TrailingTotals:
    """Totals per store and product of the P days ending each day, in ``<warehouse>/trailing/p=<P>/day=<D>/``.

    Beside its totals, a folder names the fact files they were summed from. A day whose
    facts were replaced since (late files, a repair, a batch that fails by now) no longer
    matches, and the totals are then summed afresh instead of moved on.
    """

    def __init__(self, spark: SparkSession, warehouse: str, period: int):
        self.spark = spark
        self.facts = FactTable(spark, warehouse)
        self.period = period
        self.path = f"{warehouse.rstrip('/')}/trailing/p={period}"

    def folder(self, day) -> str:
        return f"{self.path}/day={as_date(day).isoformat()}"

    def _fact_files(self, days: Iterable[dt.date]) -> dict[str, list[str]]:
        """The files that hold each day's facts now; days without facts are left out."""
        found = {d.isoformat(): [n for n in fsys.list_names(self.spark, self.facts.day_path(d)) if n.startswith("part-")] for d in days}
        return {d: sorted(names) for d, names in found.items() if names}

    def _sources(self, day: dt.date) -> dict[str, list[str]] | None:
        """The fact files that a day's totals were summed from; None when they are missing or incomplete."""
        record = f"{self.folder(day)}/_sources.json"
        return json.loads(fsys.read_text(self.spark, record)) if fsys.exists(self.spark, record) else None

    def advance(self, day) -> list[dt.date]:
        """Bring the totals of the window ending ``day`` up to date; returns the days whose facts were read.

        They follow from the latest earlier totals when that reads fewer days than the
        window has. Nothing is read when the stored totals are still right.
        """
        d = as_date(day)
        window = self._fact_files(window_days(d, self.period))
        if self._sources(d) == window:
            return []
        added, taken, terms = sorted(window), [], []
        for back in range(1, self.period):
            before = d - dt.timedelta(days=back)
            known = self._sources(before)
            if known is None:
                continue
            if known == self._fact_files(map(as_date, known)):
                enter, leave = sorted(window.keys() - known.keys()), sorted(known.keys() - window.keys())
                if len(enter) + len(leave) < len(window):
                    added, taken = enter, leave
                    terms.append(self.spark.read.schema(TOTALS).parquet(self.folder(before)))
            break
        terms += [fact_totals(self.facts.read(days), sign) for days, sign in ((added, 1), (taken, -1)) if days]
        totals = add_up(*terms) if terms else self.spark.createDataFrame([], TOTALS)
        totals.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.folder(d))
        # Written last: totals without it are those of a stopped run.
        fsys.write_text(self.spark, f"{self.folder(d)}/_sources.json", json.dumps(window))
        return [as_date(x) for x in added + taken]

    def read(self, days: Iterable) -> DataFrame:
        """end_day, store_id, product_id, qty and turnover of the windows ending the given days."""
        schema = StructType([*TOTALS.fields, StructField("day", DateType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*[self.folder(d) for d in days])
        return measures(rows).select(F.col("day").alias("end_day"), "store_id", "product_id", "qty", "turnover")


def long_window_leaders(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N, period: int = 14, warehouse: str | None = None) -> DataFrame:
    """Each store's true top N by turnover over the two weeks ending every valid day.

    The facts of all valid days are stored first; then the window moves on day by day. A
    store has a list for the days it sent a price file.
    """
    job = DailyRun(spark, warehouse or new_run_folder(spark, "windows"), load_inputs(spark, tables_dir))
    ends = sorted(d for d, verdict in job.backfill_facts().items() if verdict == OK)
    if not ends:
        raise NoHistory("no valid day in the sales log")
    totals = TrailingTotals(spark, job.warehouse, period)
    for d in ends:
        totals.advance(d)
    roster = price_file_stores(job.inputs.prices).withColumnRenamed("day", "end_day")
    rows = totals.read(ends).join(roster, ["end_day", "store_id"], "left_semi")
    return top_n(rows, ["end_day", "store_id"], "turnover", n).select("end_day", "store_id", "product_id", "turnover", "rank")
