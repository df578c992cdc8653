"""Streaming jobs of the chain: per-store daily and hourly totals, priced totals, inbox counts.

Every job is a pair: ``start_*`` runs the stream and stores per-batch partial
aggregates (see ``shelfrank.streaming.totals``), ``read_*`` sums them into the
running result. Lines count on their receipt day (or hour) whatever file they
came in, so late lines count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from shelfrank.functions import line_day, price_amount
from shelfrank.functions.columns import local_receipt_time
from shelfrank.schemas import PRICE_TYPE, TURNOVER_TYPE
from shelfrank.streaming.totals import compact, read_partials, run_partials

_S = StructField

# --- store and day ---------------------------------------------------------
STORE_DAY_PARTIALS = StructType([_S("store_id", StringType()), _S("day", DateType()), _S("lines", LongType()), _S("qty", LongType())])


def start_store_day_totals(lines: DataFrame, deltas_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Running lines and units per store and receipt day, priced or not."""
    keyed = lines.withColumn("day", line_day("sold_at")).where(F.col("store_id").isNotNull() & F.col("day").isNotNull())
    return run_partials(keyed, deltas_dir, checkpoint_dir, ["store_id", "day"],
                        [F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")], once)


def read_store_day_totals(spark: SparkSession, deltas_dir: str) -> DataFrame:
    parts = read_partials(spark, deltas_dir, STORE_DAY_PARTIALS)
    return parts.groupBy("store_id", "day").agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty"))


# --- store and hour ------------------------------------------------------------
HOURLY_PARTIALS = StructType([_S("store_id", StringType()), _S("window_start", TimestampNTZType()), _S("lines", LongType()), _S("qty", LongType())])


def start_hourly_sales(lines: DataFrame, deltas_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Running lines and units per store in one-hour windows of local receipt time."""
    timed = lines.withColumn("t", local_receipt_time("sold_at")).where(F.col("store_id").isNotNull() & F.col("t").isNotNull())
    keyed = timed.withColumn("window_start", F.window("t", "1 hour").start.cast("timestamp_ntz"))
    return run_partials(keyed, deltas_dir, checkpoint_dir, ["store_id", "window_start"],
                        [F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")], once)


def read_hourly_sales(spark: SparkSession, deltas_dir: str) -> DataFrame:
    parts = read_partials(spark, deltas_dir, HOURLY_PARTIALS)
    return parts.groupBy("store_id", "window_start").agg(F.sum("lines").alias("lines"), F.sum("qty").alias("qty"))


# --- priced totals -------------------------------------------------------------
SALES_PARTIALS = StructType([_S("store_id", StringType()), _S("product_id", StringType()), _S("day", DateType()),
                             _S("n_tx", LongType()), _S("qty", LongType())])
PRICE_PARTIALS = StructType([_S("store_id", StringType()), _S("product_id", StringType()), _S("day", DateType()),
                             _S("price", PRICE_TYPE)])


def start_sales_totals(lines: DataFrame, deltas_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Running n_tx and units per store, product and receipt day, without batch validation."""
    keyed = lines.withColumn("day", line_day("sold_at")).where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("day").isNotNull()
    )
    return run_partials(keyed, deltas_dir, checkpoint_dir, ["store_id", "product_id", "day"],
                        [F.count("tx_id").alias("n_tx"), F.sum("qty").alias("qty")], once)


def start_price_listings(prices: DataFrame, deltas_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Running resolved prices (highest listed) per store, product and day from arriving price files."""
    keyed = prices.where(F.col("store_id").isNotNull() & F.col("day").isNotNull() & F.col("product_id").isNotNull())
    return run_partials(keyed, deltas_dir, checkpoint_dir, ["store_id", "product_id", "day"],
                        [F.max(price_amount("price")).alias("price")], once)


def read_priced_totals(spark: SparkSession, sales_deltas: str, price_deltas: str) -> DataFrame:
    """Running priced totals: summed sales joined to the prices known so far.

    Pricing happens when reading, so a price file that arrives after the sales
    it prices still prices them.
    """
    sales = read_partials(spark, sales_deltas, SALES_PARTIALS).groupBy("store_id", "product_id", "day").agg(
        F.sum("n_tx").alias("n_tx"), F.sum("qty").alias("qty")
    )
    prices = read_partials(spark, price_deltas, PRICE_PARTIALS).groupBy("store_id", "product_id", "day").agg(
        F.max("price").alias("price")
    )
    return sales.join(prices, ["store_id", "product_id", "day"], "inner").select(
        "store_id", "product_id", "day", "n_tx", "qty",
        (F.col("price") * F.col("qty")).cast(TURNOVER_TYPE).alias("turnover"),
    )


# --- inbox arrivals ---------------------------------------------------------------
ARRIVAL_PARTIALS = StructType([_S("kind", StringType()), _S("window_start", TimestampNTZType()), _S("arrivals", LongType())])


def start_arrival_counts(arrivals: DataFrame, deltas_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Running file arrivals per kind in one-hour windows of arrival time (redeliveries count)."""
    keyed = arrivals.withColumn("window_start", F.window("arrived_at", "1 hour").start.cast("timestamp_ntz"))
    return run_partials(keyed, deltas_dir, checkpoint_dir, ["kind", "window_start"],
                        [F.count(F.lit(1)).alias("arrivals")], once)


def read_arrival_counts(spark: SparkSession, deltas_dir: str) -> DataFrame:
    parts = read_partials(spark, deltas_dir, ARRIVAL_PARTIALS)
    return parts.groupBy("kind", "window_start").agg(F.sum("arrivals").alias("arrivals"))


# --- compaction -------------------------------------------------------------------
def compact_store_day_totals(spark: SparkSession, deltas_dir: str) -> int | None:
    """Fold the store-day partials written so far into one table."""
    return compact(spark, deltas_dir, STORE_DAY_PARTIALS, ["store_id", "day"], _sums("lines", "qty"))


def compact_hourly_sales(spark: SparkSession, deltas_dir: str) -> int | None:
    """Fold the hourly partials written so far into one table."""
    return compact(spark, deltas_dir, HOURLY_PARTIALS, ["store_id", "window_start"], _sums("lines", "qty"))


def compact_sales_totals(spark: SparkSession, deltas_dir: str) -> int | None:
    """Fold the priced-totals sales partials written so far into one table."""
    return compact(spark, deltas_dir, SALES_PARTIALS, ["store_id", "product_id", "day"], _sums("n_tx", "qty"))


def compact_price_listings(spark: SparkSession, deltas_dir: str) -> int | None:
    """Fold the resolved prices written so far into one table."""
    return compact(spark, deltas_dir, PRICE_PARTIALS, ["store_id", "product_id", "day"], [F.max("price").alias("price")])


def compact_arrival_counts(spark: SparkSession, deltas_dir: str) -> int | None:
    """Fold the arrival counts written so far into one table."""
    return compact(spark, deltas_dir, ARRIVAL_PARTIALS, ["kind", "window_start"], _sums("arrivals"))


def _sums(*columns: str) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]
