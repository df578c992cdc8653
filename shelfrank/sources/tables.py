"""Readers for the landed Parquet tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.schemas import INBOX_FILE, PRICE_LINE, SALES_LINE


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; with a schema, only its columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All till lines: tx_id, sold_at, store_id, product_id, qty, src_file."""
    return read_table(spark, tables_dir, "till_lines", SALES_LINE)


def price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price-file lines: src_file, product_id, price (text as written)."""
    return read_table(spark, tables_dir, "price_lines", PRICE_LINE)


def inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox log: one row per arrival of an input file."""
    return read_table(spark, tables_dir, "inbox_files", INBOX_FILE)
