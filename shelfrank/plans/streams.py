"""Running totals with the landed tables as streams.

Each query consumes the table's files that are there, stores partial totals per
micro-batch and returns their sums. With ``state_dir`` given, a later call goes
on from the checkpoint kept there and reads only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.schemas import INBOX_FILE, PRICE_LINE, SALES_LINE
from shelfrank.session import new_run_folder
from shelfrank.streaming import jobs, top_lists
from shelfrank.streaming.ingest import with_store_day


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    # As a pattern the path may be a single file, too; a plain path would have to be a folder.
    path = f"{tables_dir.rstrip('/')}/{name}[.]parquet"
    return spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(path)


def stream_store_day_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running lines and units per store and receipt day, late lines included."""
    state = state_dir or new_run_folder(spark, "store-day-totals")
    lines = _table_stream(spark, tables_dir, "till_lines", SALES_LINE)
    jobs.start_store_day_totals(lines, f"{state}/sales", f"{state}/progress").awaitTermination()
    return jobs.read_store_day_totals(spark, f"{state}/sales")


def stream_hourly_sales(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running lines and units per store and hour of local receipt time."""
    state = state_dir or new_run_folder(spark, "hourly-sales")
    lines = _table_stream(spark, tables_dir, "till_lines", SALES_LINE)
    jobs.start_hourly_sales(lines, f"{state}/sales", f"{state}/progress").awaitTermination()
    return jobs.read_hourly_sales(spark, f"{state}/sales")


def stream_priced_totals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running priced totals per store, product and receipt day; prices may land after the sales."""
    state = state_dir or new_run_folder(spark, "priced-totals")
    lines = _table_stream(spark, tables_dir, "till_lines", SALES_LINE)
    prices = with_store_day(_table_stream(spark, tables_dir, "price_lines", PRICE_LINE))
    running = [
        jobs.start_sales_totals(lines, f"{state}/sales", f"{state}/sales-progress"),
        jobs.start_price_listings(prices, f"{state}/prices", f"{state}/prices-progress"),
    ]
    for query in running:
        query.awaitTermination()
    return jobs.read_priced_totals(spark, f"{state}/sales", f"{state}/prices")


def live_top_lists(spark: SparkSession, tables_dir: str, state_dir: str | None = None, n: int = 100) -> DataFrame:
    """Every store's top N lists by quantity and turnover, replaced day by day as sales and prices land."""
    state = state_dir or new_run_folder(spark, "top-lists")
    lines = _table_stream(spark, tables_dir, "till_lines", SALES_LINE)
    prices = with_store_day(_table_stream(spark, tables_dir, "price_lines", PRICE_LINE))
    top_lists.start_top_lists(lines, prices, state, n).awaitTermination()
    return top_lists.read_top_lists(spark, state)


def stream_arrival_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running file arrivals per kind and hour, files delivered again included."""
    state = state_dir or new_run_folder(spark, "arrival-counts")
    arrivals = _table_stream(spark, tables_dir, "inbox_files", INBOX_FILE)
    jobs.start_arrival_counts(arrivals, f"{state}/arrivals", f"{state}/progress").awaitTermination()
    return jobs.read_arrival_counts(spark, f"{state}/arrivals")
