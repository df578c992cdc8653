"""Consume-once ingest of the files landing in an inbox folder.

Sales files and price files are read with Spark's file stream source: each
file name is taken once (the source's log remembers every name it has read,
so a file delivered again under the same name is skipped), progress lives in
the checkpoint folder, and the Parquet file sink commits each micro-batch
exactly once, so a stop and restart neither loses nor doubles a file.
Given an archive folder, the ingest jobs then move the consumed files there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions import price_file_day, price_file_store, sales_file_day
from shelfrank.schemas import PRICE_FILE, SALES_FILE
from shelfrank.sinks import filesystem as fsys
from shelfrank.sources.delimited import DELIMITER, PRICE_GLOB, SALES_GLOB

LANDED_SALES_COLUMNS = ["tx_id", "sold_at", "store_id", "product_id", "qty", "src_file", "file_day"]
LANDED_PRICE_COLUMNS = ["src_file", "store_id", "day", "product_id", "price"]


def _file_stream(spark: SparkSession, inbox_dir: str, schema, glob: str, archive_dir: str | None, max_files: int | None) -> DataFrame:
    reader = (
        spark.readStream.schema(schema)
        .option("sep", DELIMITER)
        .option("header", False)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", glob)
        # Files count by name alone: old timestamps are read, and names are remembered for good.
        .option("maxFileAge", "36500d")
    )
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(inbox_dir).withColumn("src_file", F.col("_metadata.file_name"))


def sales_stream(spark: SparkSession, inbox_dir: str, archive_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Sales lines of the files landing in ``inbox_dir``, tagged with src_file and file_day."""
    lines = _file_stream(spark, inbox_dir, SALES_FILE, SALES_GLOB, archive_dir, max_files)
    return lines.withColumn("file_day", sales_file_day("src_file")).select(*LANDED_SALES_COLUMNS)


def price_stream(spark: SparkSession, inbox_dir: str, archive_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Price lines of the files landing in ``inbox_dir``, with store and day from the file name."""
    return with_store_day(_file_stream(spark, inbox_dir, PRICE_FILE, PRICE_GLOB, archive_dir, max_files))


def with_store_day(lines: DataFrame) -> DataFrame:
    """Price lines with the store and day that their file's name gives."""
    return lines.select(
        "src_file",
        price_file_store("src_file").alias("store_id"),
        price_file_day("src_file").alias("day"),
        "product_id",
        "price",
    )


def land(stream: DataFrame, table_dir: str, checkpoint_dir: str, partition_by: str, once: bool = True) -> StreamingQuery:
    """Write a stream to a Parquet table partitioned by ``partition_by``, exactly once.

    With ``once`` the query consumes what has arrived and stops
    (``availableNow``); a later start resumes from the checkpoint.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(partition_by)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def _consume(spark, stream: DataFrame, pattern: str, table_dir: str, checkpoint_dir: str, partition_by: str, archive_dir: str | None) -> None:
    # The stream takes every file that is there when it starts, so all files listed before are landed after it.
    # After a stop between landing and moving, the next run skips those files and moves them.
    waiting = fsys.matching(spark, pattern) if archive_dir else []
    land(stream, table_dir, checkpoint_dir, partition_by).awaitTermination()
    if waiting:
        fsys.move_into(spark, waiting, archive_dir)


def ingest_sales(spark: SparkSession, inbox_dir: str, table_dir: str, checkpoint_dir: str, archive_dir: str | None = None) -> None:
    """Consume the sales files that have arrived into the landed table, then stop.

    ``inbox_dir`` may be a glob of folders. With an archive folder, the consumed
    files then leave the inbox, files delivered again included.
    """
    _consume(spark, sales_stream(spark, inbox_dir), f"{inbox_dir}/{SALES_GLOB}", table_dir, checkpoint_dir, "file_day", archive_dir)


def ingest_prices(spark: SparkSession, inbox_dir: str, table_dir: str, checkpoint_dir: str, archive_dir: str | None = None) -> None:
    """Like ``ingest_sales``, for price files."""
    _consume(spark, price_stream(spark, inbox_dir), f"{inbox_dir}/{PRICE_GLOB}", table_dir, checkpoint_dir, "day", archive_dir)


def landed_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed sales table (only committed files are read)."""
    return spark.read.parquet(table_dir).select(*LANDED_SALES_COLUMNS)


def landed_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed price table (only committed files are read)."""
    return spark.read.parquet(table_dir).select(*LANDED_PRICE_COLUMNS)
