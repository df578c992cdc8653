"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import new_run_folder

# Rows up to which a written table may be broadcast: some 10 MB of narrow rows.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    This cuts the lineage at a place every executor can reach, so a lost
    executor costs no recomputation and a plan that uses the rows twice computes
    them once. The folder belongs to the run and goes with the shared folder.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a written table after counting it; else leave it to a shuffle join."""
    return F.broadcast(table) if table.count() <= rows else table


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that the DataFrame does not use yet."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return df["`" + name.replace("`", "``") + "`"]


def read_columns(spark: SparkSession, tables_dir: str, table: str, *names: str) -> DataFrame:
    """The named columns of ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*names)
