"""Readers for the raw pipe-delimited input files the tills and stores send.

Sales files are ``transactions_<yyyyMMdd><suffix>.data`` and price files
``reference_prod-<store>_<yyyyMMdd>.data``; neither has a header. Each reader
does one scan of a folder or glob with a fixed schema and tags every row with
the name of the file it came from, so a day's many shards and many stores'
price lists are one scan, not one job per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shelfrank.schemas import PRICE_FILE, SALES_FILE

DELIMITER = "|"
SALES_GLOB = "transactions_*.data"
PRICE_GLOB = "reference_prod-*.data"


def _read(spark: SparkSession, paths: str | list[str], schema, glob: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", DELIMITER)
        .option("header", False)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("pathGlobFilter", glob)
        .csv(paths)
        .withColumn("src_file", F.col("_metadata.file_name"))
    )


def read_delimited(
    spark: SparkSession, paths: str | list[str], schema=None, header: bool = True
) -> DataFrame | None:
    """Read pipe-delimited files; None when no file matches.

    With a schema, names and types come from it and nothing is inferred; without
    one, names come from the header and every column is text.
    """
    reader = spark.read.option("sep", DELIMITER).option("header", header).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    try:
        return reader.csv(paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_sales_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Sales lines from the sales files among files or folders: the table's columns with src_file from each file name."""
    return _read(spark, paths, SALES_FILE, SALES_GLOB).select(
        "tx_id", "sold_at", "store_id", "product_id", "qty", "src_file"
    )


def read_price_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Price lines from the price files among files or folders: src_file, product_id and the price text."""
    return _read(spark, paths, PRICE_FILE, PRICE_GLOB).select("src_file", "product_id", "price")
