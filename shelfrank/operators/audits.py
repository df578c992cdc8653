"""Data-quality audits and totals over the raw inputs and the priced facts.

Each function is a DataFrame-to-DataFrame transform built from grouped
aggregates and equi-joins (semi, anti, outer) on the natural keys. Grouped
aggregates combine map-side first, so a store, day or group of repeated lines
that holds a third of all rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import day8_to_date, line_day, price_file_day, sales_file_day
from shelfrank.functions.columns import local_receipt_time

SALES_COLUMNS = ["tx_id", "sold_at", "store_id", "product_id", "qty", "src_file"]


# --- totals over the priced facts ------------------------------------------------
def store_day_totals(facts: DataFrame) -> DataFrame:
    """Per store and day: products sold, transactions, units and turnover (no top-N cut)."""
    return facts.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("n_tx").alias("n_tx"),
        F.sum("qty").alias("qty"),
        F.sum("turnover").alias("turnover"),
    )


def chain_day_totals(facts: DataFrame) -> DataFrame:
    """Per day, chain-wide: trading stores, distinct products, transactions, units, turnover."""
    return facts.groupBy("day").agg(
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("product_id").alias("products"),
        F.sum("n_tx").alias("n_tx"),
        F.sum("qty").alias("qty"),
        F.sum("turnover").alias("turnover"),
    )


def product_totals(facts: DataFrame) -> DataFrame:
    """Per product over the given facts: stores and days with a fact, units and turnover."""
    return facts.groupBy("product_id").agg(
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("day").alias("days"),
        F.sum("qty").alias("qty"),
        F.sum("turnover").alias("turnover"),
    )


# --- raw sales lines ----------------------------------------------------------
def _d8(sold_at: str = "sold_at"):
    """The first 8 characters of the receipt time, the raw key of the business day.

    Grouping on it and converting to a date afterwards gives the same groups as
    grouping on the date (valid digit strings and dates correspond one to one),
    with the conversion done once per group instead of once per line.
    """
    return F.substring(sold_at, 1, 8).alias("d8")


def receipts_per_store_day(sales: DataFrame) -> DataFrame:
    """Per store (as written) and receipt day: lines, and receipts as distinct tx ids."""
    out = sales.where(F.col("store_id").isNotNull()).groupBy("store_id", _d8()).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("tx_id").alias("receipts")
    )
    return out.select("store_id", day8_to_date("d8").alias("day"), "lines", "receipts").where(F.col("day").isNotNull())


def non_positive_lines(sales: DataFrame) -> DataFrame:
    """Per store and receipt day: zero-quantity lines, returns, returned units, lines without qty."""
    out = sales.groupBy("store_id", _d8()).agg(
        F.count(F.when(F.col("qty") == 0, 1)).alias("zero_lines"),
        F.count(F.when(F.col("qty") < 0, 1)).alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("qty") < 0, -F.col("qty"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.count(F.when(F.col("qty").isNull(), 1)).alias("null_qty_lines"),
    )
    out = out.select("store_id", day8_to_date("d8").alias("day"), *[c for c in out.columns if c not in ("store_id", "d8")])
    return out.where(F.col("day").isNotNull() & ((F.col("zero_lines") + F.col("return_lines") + F.col("null_qty_lines")) > 0))


# Receipt time with its offset: yyyyMMddTHHmmss followed by +hhmm or -hhmm.
RECEIPT_TIME_PATTERN = r"^[0-9]{8}T[0-9]{6}[+-][0-9]{4}$"


def offset_day_shift_audit(sales: DataFrame) -> DataFrame:
    """Lines whose day would change if receipt times were converted to UTC, per store and day.

    The written local day is the business day; this audit shows how many
    lines a time-zone conversion would move, which is why none is done.
    """
    timed = sales.where(F.col("sold_at").rlike(RECEIPT_TIME_PATTERN))
    local = local_receipt_time("sold_at")
    sign = F.when(F.substring("sold_at", 16, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring("sold_at", 17, 2).cast("int") * 60 + F.substring("sold_at", 19, 2).cast("int"))
    shifted = timed.select(
        "store_id",
        line_day("sold_at").alias("day"),
        local.alias("local"),
        F.timestamp_add("MINUTE", -minutes, local).alias("utc"),
    ).where(F.col("local").isNotNull() & F.col("day").isNotNull())
    return (
        shifted.where(F.to_date("utc") != F.to_date("local"))
        .groupBy("store_id", "day")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quarantine_lines(sales: DataFrame) -> DataFrame:
    """Lines that can never enter a fact, with the first reason: no_store, no_product, no_day."""
    reason = (
        F.when(F.col("store_id").isNull(), F.lit("no_store"))
        .when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(line_day("sold_at").isNull(), F.lit("no_day"))
    )
    return sales.select(*SALES_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def late_lines(sales: DataFrame) -> DataFrame:
    """Per file and receipt day: lines filed under a day other than their receipt day."""
    counts = sales.groupBy("src_file", _d8()).agg(F.count(F.lit(1)).alias("lines"))
    parsed = counts.select(
        "src_file", sales_file_day("src_file").alias("file_day"), day8_to_date("d8").alias("line_day"), "lines"
    )
    return parsed.where(F.col("line_day").isNotNull() & (F.col("line_day") != F.col("file_day")))


def duplicate_lines(sales: DataFrame) -> DataFrame:
    """Groups of lines equal in all six columns (nulls equal) with more than one copy.

    Most lines occur once, so grouping whole lines would hold nearly all of a task's lines in
    memory. Hashes are counted first; only lines whose hash repeats are then compared in full.
    """
    hashed = sales.select(*SALES_COLUMNS, F.xxhash64(*SALES_COLUMNS).alias("line_hash"))
    repeated = hashed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line_hash")
    return (
        hashed.join(repeated, "line_hash", "left_semi")
        .groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# --- price files ----------------------------------------------------------------
def price_change_log(prices: DataFrame) -> DataFrame:
    """Each change of a store's resolved price for a product from one listed day to the next."""
    listed = prices.where(F.col("price").isNotNull())
    w = Window.partitionBy("store_id", "product_id").orderBy("day")
    with_prev = listed.withColumn("old_price", F.lag("price").over(w))
    return with_prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price"))).select(
        "store_id", "product_id", "day", "old_price", F.col("price").alias("new_price")
    )


def price_dispersion(prices: DataFrame) -> DataFrame:
    """Per product and day: stores listing a price, lowest and highest price."""
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("product_id", "day")
        .agg(F.count(F.lit(1)).alias("stores"), F.min("price").alias("low"), F.max("price").alias("high"))
    )


def assortment_size(prices: DataFrame, files: DataFrame) -> DataFrame:
    """Per store and day with a price file: products listed and products with a usable price."""
    sizes = prices.groupBy("store_id", "day").agg(
        F.count(F.lit(1)).alias("listed"), F.count("price").alias("priced")
    )
    return files.join(sizes, ["store_id", "day"], "left").select(
        "store_id",
        "day",
        F.coalesce(F.col("listed"), F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce(F.col("priced"), F.lit(0)).cast("bigint").alias("priced"),
    )


def price_conflicts(listings: DataFrame, keys: Sequence[str] = ("store_id", "day", "product_id")) -> DataFrame:
    """Products listed with at least two different prices in one store's daily file."""
    lines = listings.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    return (
        lines.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("lines"), F.min("price").alias("low"), F.max("price").alias("high"))
        .where(F.col("low") < F.col("high"))
    )


# A price written with more than two digits after the point, such as 2.949.
EXTRA_DECIMALS_PATTERN = r"\.[0-9]{3,}"


def price_text_audit(price_lines: DataFrame) -> DataFrame:
    """Per price file: whether its name parses, lines, empty prices, extra decimals, lines without product."""
    name_ok = price_file_day("src_file").isNotNull()
    return price_lines.groupBy("src_file").agg(
        F.first(name_ok).alias("name_ok"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("empty_prices"),
        F.count(F.when(F.col("price").rlike(EXTRA_DECIMALS_PATTERN), 1)).alias("extra_decimals"),
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("no_product"),
    )


# --- sales against price files --------------------------------------------------
def unpriced_sales(batch: DataFrame, prices: DataFrame, day_column: str = "day") -> DataFrame:
    """Per store and day: lines whose store and product have no listing that day.

    ``batch`` holds the lines of valid days with their day key (``day_column``,
    a date or a ``yyyyMMdd`` string, the same in ``prices``); a listing with a
    null price still counts as listed. Ids match exactly. Lines are first
    summed per store, product and day, so the anti join sees one row per key
    however many lines a key has.
    """
    keys = ["store_id", "product_id", day_column]
    lines = batch.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    per_key = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"))
    unlisted = per_key.join(prices.select(*keys), keys, "left_anti")
    out = unlisted.groupBy("store_id", day_column).agg(
        F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("products")
    )
    day = F.col("day") if day_column == "day" else day8_to_date(day_column)
    return out.select("store_id", day.alias("day"), "lines", "qty", "products")


def store_file_lines(sales: DataFrame) -> DataFrame:
    """Lines per store (as written) and sales-file day, counted before the names are parsed."""
    per_file = sales.where(F.col("store_id").isNotNull()).groupBy("store_id", "src_file").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return per_file.select("store_id", sales_file_day("src_file").alias("day"), "lines").where(F.col("day").isNotNull())


def stores_missing_prices(store_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Stores (as written) that sold on a day but sent no price file for exactly that id.

    ``store_lines`` is ``store_file_lines`` of the sales log.
    """
    sold = store_lines.groupBy("store_id", "day").agg(F.sum("lines").alias("lines"))
    return sold.join(files, ["store_id", "day"], "left_anti")


def idle_priced_stores(store_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Stores that sent a price file for a day but have no line in that day's sales files."""
    sold = store_lines.select("store_id", "day")
    return files.join(sold, ["store_id", "day"], "left_anti").select("store_id", "day")


def _fold(col):
    """Trim Unicode white space and fold case.

    Upper then lower case gives one form for letters with several cases; the
    final sigma folds to the plain sigma and the sharp s, which folds to two
    letters, is expanded explicitly.
    """
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    lowered = F.translate(F.lower(F.upper(trimmed)), "\u03c2", "\u03c3")
    return F.regexp_replace(lowered, "[\u00df\u1e9e]", "ss")


def id_variant_audit(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Sales store ids that match no price-file store exactly, but would after trimming and folding case."""
    known = files.select("store_id").distinct()
    counts = sales.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("lines"))
    strangers = counts.join(known, "store_id", "left_anti").withColumn("key", _fold(F.col("store_id")))
    keyed = known.groupBy(_fold(F.col("store_id")).alias("key")).agg(F.min("store_id").alias("matched_id"))
    return strangers.join(keyed, "key", "inner").select("store_id", "matched_id", "lines")


# --- inbox log ------------------------------------------------------------------------
def _name_day(col):
    return F.coalesce(sales_file_day(col), price_file_day(col))


def file_arrival_lag(inbox: DataFrame) -> DataFrame:
    """Per input file: kind, day in its name, first arrival, hours late, deliveries."""
    per_file = inbox.groupBy("file_name").agg(
        F.min("kind").alias("kind"),
        F.min("arrived_at").alias("first_arrival"),
        F.count(F.lit(1)).alias("deliveries"),
    ).withColumn("file_day", _name_day(F.col("file_name")))
    lag = F.expr("timestampdiff(MICROSECOND, CAST(file_day AS TIMESTAMP_NTZ), first_arrival)") / F.lit(3.6e9)
    return per_file.select(
        "file_name", "kind", "file_day", "first_arrival", lag.cast("double").alias("lag_hours"), "deliveries"
    )


def redelivered_files(inbox: DataFrame) -> DataFrame:
    """Files delivered more than once under the same name, with first and last arrival."""
    return (
        inbox.groupBy("file_name")
        .agg(
            F.min("kind").alias("kind"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("deliveries") > 1)
    )

