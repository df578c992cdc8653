"""The fact table and the report folders a daily run writes.

Layout under one warehouse folder:

    facts/day=<D>/                                    priced daily facts
    rejected_days/                                    days whose batch failed, with the verdict
    reports/<report>/n=<N>/day=<D>/[store_id=<id>/]   daily reports
    reports/<report>/n=<N>/p=<P>/day=<D>/[store_id=<id>/]  period reports

A day is replaced by overwriting its own ``day=<D>`` folder, so a rerun of D
never touches another day and never leaves rows of an earlier run behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from shelfrank.functions import as_date
from shelfrank.schemas import FACTS, TURNOVER_TYPE
from shelfrank.session import new_run_folder
from shelfrank.sinks import filesystem as fsys


# Recorded for a day whose batch failed but whose facts were rebuilt from refiled lines.
REPAIRED = "repaired"


class MissingFacts(ValueError):
    """No stored facts for the days a job needs."""


def written(df: DataFrame, label: str) -> DataFrame:
    """Write rows that a job reads more than once to a new shared folder, and read them back."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class FactTable:
    """Day-partitioned Parquet table of priced facts."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.path = f"{warehouse.rstrip('/')}/facts"

    def day_path(self, day) -> str:
        return f"{self.path}/day={as_date(day).isoformat()}"

    def write_day(self, facts: DataFrame, day) -> None:
        """Replace the stored facts of one day (an empty day still gets its folder)."""
        d = as_date(day)
        facts.where(F.col("day") == F.lit(d)).drop("day").write.mode("overwrite").parquet(self.day_path(d))

    def write_days(self, facts: DataFrame, days: Iterable) -> None:
        """Replace the stored facts of many days in one job; other days stay as they are."""
        days = [as_date(d) for d in days]
        if not days:
            return
        built = Observation()
        counts = [F.count(F.when(F.col("day") == F.lit(d), 1)).alias(d.isoformat()) for d in days]
        (
            facts.where(F.col("day").isin(days))
            .observe(built, *counts)
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )
        # A valid day without any priced sale still records that it was built, and loses older facts.
        for d in days:
            if not built.get[d.isoformat()]:
                self.spark.createDataFrame([], FACTS).drop("day").write.mode("overwrite").parquet(self.day_path(d))

    def stored_days(self, days: Iterable) -> list[dt.date]:
        return sorted(as_date(d) for d in days if fsys.exists(self.spark, self.day_path(d)))

    def all_days(self) -> list[dt.date]:
        names = fsys.list_names(self.spark, self.path)
        return sorted(as_date(n[4:]) for n in names if n.startswith("day="))

    def read(self, days: Iterable | None = None) -> DataFrame:
        """Stored facts of the given days (all days when None), reading only their folders.

        No stored day gives an empty table; jobs that need history check first.
        """
        wanted = self.all_days() if days is None else self.stored_days(days)
        if not wanted:
            return self.spark.createDataFrame([], FACTS)
        paths = [self.day_path(d) for d in wanted]
        return (
            self.spark.read.schema(FACTS)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*FACTS.fieldNames())
        )


class RejectedDays:
    """Record of days whose sales batch failed validation, with the latest verdict.

    A day whose batch passes again is recorded as ``ok``, one whose facts were rebuilt
    from refiled lines as ``repaired``. Neither counts as rejected.
    """

    SCHEMA = StructType([StructField("day", DateType()), StructField("verdict", FACTS["product_id"].dataType)])

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.path = f"{warehouse.rstrip('/')}/rejected_days"

    def record(self, verdicts: dict) -> None:
        """Store the verdict of each day, replacing earlier records of those days."""
        rows = [(as_date(d), v) for d, v in sorted(verdicts.items())]
        if not rows:
            return
        df = self.spark.createDataFrame(rows, self.SCHEMA)
        df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        if not fsys.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path).where(~F.col("verdict").isin("ok", REPAIRED))

    def verdicts(self) -> dict[dt.date, str]:
        """Every recorded day with its latest verdict, ``ok`` and ``repaired`` included."""
        if not fsys.exists(self.spark, self.path):
            return {}
        return {r["day"]: r["verdict"] for r in self.spark.read.schema(self.SCHEMA).parquet(self.path).collect()}

    def days(self) -> set[dt.date]:
        return {d for d, v in self.verdicts().items() if v not in ("ok", REPAIRED)}


class ReportFolders:
    """Parquet folders of the published reports, in the long form shared by all eight.

    One folder per run kind, N, P and day, holding a ``report=<name>`` folder per
    report and a ``store_id=<id>`` folder per store of a store report, each with
    one file. All reports of a run are written by one job, and the day's folder
    is replaced as a whole, so a rerun leaves nothing of an earlier run behind.
    """

    SCHEMA = StructType(
        [
            StructField("rank", IntegerType()),
            StructField("product_id", StringType()),
            StructField("n_tx", LongType()),
            StructField("qty", LongType()),
            StructField("turnover", TURNOVER_TYPE),
            StructField("report", StringType()),
            StructField("store_id", StringType()),
        ]
    )

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.path = f"{warehouse.rstrip('/')}/reports"

    def root(self, kind: str, n: int, period: int | None = None) -> str:
        base = f"{self.path}/{kind}/n={n}"
        return f"{base}/p={period}" if kind == "period" else base

    def folder(self, kind: str, day, n: int, period: int | None = None) -> str:
        return f"{self.root(kind, n, period)}/day={as_date(day).isoformat()}"

    def writers(self) -> int:
        """Tasks that write reports: creating the many small files takes the time, so every core gets some."""
        return 3 * self.spark.sparkContext.defaultParallelism

    def write(self, kind: str, rows: DataFrame, day, n: int, period: int | None = None) -> None:
        """Replace the reports of one run kind and day with ``rows`` (long form)."""
        (
            rows.select(*self.SCHEMA.fieldNames())
            .repartition(self.writers(), "report", "store_id")
            .sortWithinPartitions("report", "store_id", "rank")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("report", "store_id")
            .parquet(self.folder(kind, day, n, period))
        )

    def write_days(self, kind: str, rows: DataFrame, days: Iterable, n: int, period: int | None = None) -> None:
        """Replace the reports of many days in one job (``rows`` carries ``day``)."""
        older = [d for d in days if fsys.exists(self.spark, self.folder(kind, d, n, period))]
        files = lambda: set(self.read(kind, older, n, period).inputFiles()) if older else set()
        before = files()
        (
            rows.select(*self.SCHEMA.fieldNames(), "day")
            .repartition(self.writers(), "day", "report", "store_id")
            .sortWithinPartitions("report", "store_id", "rank")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "report", "store_id")
            .parquet(self.root(kind, n, period))
        )
        # The job replaces only the folders of stores that it writes. Those of stores that dropped out are emptied.
        for folder in {path.rsplit("/", 1)[0] for path in before & files()}:
            self.spark.createDataFrame([], StructType(self.SCHEMA.fields[:5])).write.mode("overwrite").parquet(folder)

    def read(self, kind: str, days: Iterable, n: int, period: int | None = None) -> DataFrame:
        """Stored report rows of the given days, with ``day``."""
        root = self.root(kind, n, period)
        paths = [self.folder(kind, d, n, period) for d in days]
        schema = StructType([*self.SCHEMA.fields[:5], StructField("day", DateType()), *self.SCHEMA.fields[5:]])
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
