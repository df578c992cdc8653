"""Publish reports as header-bearing pipe-delimited files with fixed names.

All files of a day are written by one Spark job: every report row is
formatted as one delimited line and tagged with its file, a header line
(ordered first) is added for every file, including the files of stores that
sent prices but sold nothing, and the job writes one text file per file
key. The driver then only renames those part files to their final names,
a metadata operation per file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import as_date, day_digits
from shelfrank.sinks import filesystem as fsys

DELIMITER = "|"

# File names of the published reports, relative to the output folder, as the
# chain's downstream tools expect them; {n} is N, {store} the store id, {d}
# the day as yyyyMMdd and {p} the period P.
FILE_NAMES = {
    "daily_store_qty": "store/top_n_sales/daily/top_{n}_ventes_{store}_{d}.data",
    "daily_store_turnover": "store/top_n_turnover/daily/top_{n}_ca_{store}_{d}.data",
    "daily_global_qty": "global/top_n_sales/daily/top_{n}_ventes_GLOBAL_{d}.data",
    "daily_global_turnover": "global/top_n_turnover/daily/top_{n}_ca_GLOBAL_{d}.data",
    "period_store_qty": "store/top_n_sales/period/top_{n}_ventes_{store}_{d}-J{p}.data",
    "period_store_turnover": "store/top_n_turnover/period/top_{n}_ca_{store}_{d}-J{p}.data",
    "period_global_qty": "global/top_n_sales/period/top_{n}_ventes_GLOBAL_{d}-J{p}.data",
    "period_global_turnover": "global/top_n_turnover/period/top_{n}_ca_GLOBAL_{d}-J{p}.data",
}

# Columns of each report kind's file, in order.
FILE_COLUMNS = {
    "daily_store": ["store_id", "product_id", "day", "n_tx", "qty", "turnover", "rank"],
    "daily_global_qty": ["product_id", "day", "qty", "rank"],
    "daily_global_turnover": ["product_id", "day", "turnover", "rank"],
    "period_store_qty": ["store_id", "product_id", "qty", "rank"],
    "period_store_turnover": ["store_id", "product_id", "turnover", "rank"],
    "period_global_qty": ["product_id", "qty", "rank"],
    "period_global_turnover": ["product_id", "turnover", "rank"],
}


def _columns(report: str) -> list[str]:
    return FILE_COLUMNS["daily_store" if report.startswith("daily_store") else report]


def file_name(report: str, store: str | None, day, n: int, period: int) -> str:
    return FILE_NAMES[report].format(n=n, store=store, d=day_digits(day), p=period)


def _line(report: str, day) -> F.Column:
    cells = []
    for c in _columns(report):
        value = F.lit(as_date(day).isoformat()) if c == "day" else F.col(c).cast("string")
        cells.append(F.coalesce(value, F.lit("")))
    return F.concat_ws(DELIMITER, *cells)


def _earlier_stores(spark: SparkSession, out_dir: str, day, n: int, period: int) -> list[str]:
    """Stores that an earlier run of the day has left files of."""
    stores = set()
    for report in (r for r in FILE_NAMES if "_store_" in r):
        folder, _, name = FILE_NAMES[report].rpartition("/")
        head, tail = (x.format(n=n, d=day_digits(day), p=period) for x in name.split("{store}"))
        found = [x for x in fsys.list_names(spark, f"{out_dir}/{folder}") if x.startswith(head) and x.endswith(tail)]
        stores |= {x[len(head) : -len(tail)] for x in found}
    return sorted(stores)


def write_report_files(spark: SparkSession, rows: DataFrame, roster: DataFrame, out_dir: str, day, n: int, period: int) -> DataFrame:
    """Write the day's reports (long form: report, store_id, rank, product_id, n_tx, qty, turnover).

    ``roster`` lists the stores that get store files, with or without rows. Files of
    an earlier run are replaced; those of a store that has dropped out since are
    left with their header only. Returns each file's relative path and number of
    data rows (header excluded).
    """
    out_dir = out_dir.rstrip("/")
    earlier = spark.createDataFrame([(x,) for x in _earlier_stores(spark, out_dir, day, n, period)], "store_id string")
    stores = roster.select("store_id").union(earlier).distinct()
    lines = None
    for report in FILE_NAMES:
        part = rows.where(F.col("report") == report).select(
            F.lit(report).alias("report"), "store_id", F.col("rank").cast("int").alias("rank"), _line(report, day).alias("value")
        )
        owners = stores if "_store_" in report else spark.range(1).select(F.lit(None).cast("string").alias("store_id"))
        header = owners.select(
            F.lit(report).alias("report"), "store_id", F.lit(0).alias("rank"), F.lit(DELIMITER.join(_columns(report))).alias("value")
        )
        both = part.unionByName(header)
        lines = both if lines is None else lines.unionByName(both)
    keyed = lines.withColumn("file_key", F.concat_ws("|", "report", F.coalesce("store_id", F.lit(""))))
    staging = f"{out_dir}/_staging-{uuid4().hex}"
    (
        keyed.repartition("file_key")
        .sortWithinPartitions("file_key", "rank")
        .select("file_key", "value")
        .write.partitionBy("file_key")
        .text(staging)
    )

    def publish(folder: str) -> tuple[str, str]:
        key = unquote(folder[len("file_key="):])
        report, _, store = key.partition("|")
        part = next(p for p in fsys.list_names(spark, f"{staging}/{folder}") if p.startswith("part-"))
        target = file_name(report, store or None, day, n, period)
        fsys.replace(spark, f"{staging}/{folder}/{part}", f"{out_dir}/{target}")
        return key, target

    with ThreadPoolExecutor(16) as pool:
        paths = list(pool.map(publish, [x for x in fsys.list_names(spark, staging) if x.startswith("file_key=")]))
    fsys.remove_own(spark, staging)
    counts = rows.groupBy(F.concat_ws("|", "report", F.coalesce("store_id", F.lit(""))).alias("file_key")).agg(F.count("*").alias("n"))
    return (
        spark.createDataFrame(paths, "file_key string, path string")
        .join(counts, "file_key", "left")
        .select("path", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"))
    )


def write_single_file(spark: SparkSession, df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write a bounded result as one header-bearing pipe-delimited file at ``path``.

    For small results only (a report, an audit): the rows are gathered into one
    task to make one ordered file, then the part file is renamed into place.
    """
    staging = f"{path}._writing-{uuid4().hex}"
    (
        df.coalesce(1)
        .sortWithinPartitions(*order_by)
        .write.option("sep", DELIMITER)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    part = [p for p in fsys.list_names(spark, staging) if p.startswith("part-")][0]
    fsys.replace(spark, f"{staging}/{part}", path)
    fsys.remove_own(spark, staging)
