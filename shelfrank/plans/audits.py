"""Audit and totals queries over the input tables of one folder.

Each function reads the tables, derives what it needs with the operators of
``shelfrank.operators`` and returns a lazy DataFrame; only the day checks run
small actions (one row per day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import audits as A
from shelfrank.operators.batches import OK, batch_audit
from shelfrank.operators.facts import build_facts, per_file_product, price_file_stores, price_listings, resolve_prices
from shelfrank.plans.inputs import Inputs, load_inputs, resolve_day, sales_days
from shelfrank.plans.reports import DEFAULT_PERIOD, window_facts
from shelfrank.session import new_run_folder


def _valid_days(inputs: Inputs) -> list[dt.date]:
    """Valid days of the whole sales log, from one audit job."""
    return sorted(r["day"] for r in batch_audit(inputs.sales).collect() if r["verdict"] == OK)


def valid_facts(inputs: Inputs) -> DataFrame:
    """Priced facts of every valid day of the sales log, built in one plan."""
    return build_facts(inputs.sales, inputs.prices, _valid_days(inputs))


def _resolved(inputs: Inputs) -> DataFrame:
    return per_file_product(inputs.prices, resolve_prices)


def validate_sales_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day named by a sales file: lines, bad_lines, n_days and the verdict."""
    inputs = load_inputs(spark, tables_dir)
    return batch_audit(inputs.sales, inputs.inbox)


def read_sales_batch(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """All lines of one day's sales shards, unchanged, with their receipt day added."""
    from shelfrank.operators.batches import day_batch

    inputs = load_inputs(spark, tables_dir)
    return day_batch(inputs.sales, resolve_day(inputs.sales, day))


def read_price_files(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """One day's price lines tagged with store and day from the file name, prices as decimals."""
    inputs = load_inputs(spark, tables_dir)
    d = resolve_day(inputs.sales, day)
    return price_listings(inputs.prices, [d]).select("store_id", "day", "product_id", "price")


def resolve_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's price per product and day over all price files: the highest listed wins."""
    return _resolved(load_inputs(spark, tables_dir)).select("store_id", "product_id", "day", "price")


def store_roster(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Stores that sent a price file for the day."""
    from shelfrank.operators.facts import store_roster as roster

    inputs = load_inputs(spark, tables_dir)
    return roster(inputs.prices, resolve_day(inputs.sales, day))


def trailing_history(spark: SparkSession, tables_dir: str, day=None, period: int = DEFAULT_PERIOD, warehouse: str | None = None) -> DataFrame:
    """Stored facts of the valid days of the trailing window ending the day.

    Valid window days missing from the fact table are stored first; the
    result then reads only the window's day partitions.
    """
    from shelfrank.plans.runs import stored_window

    return stored_window(spark, tables_dir, day, period, warehouse)


def store_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and valid day: products, transactions, units and turnover from the facts."""
    return A.store_day_totals(valid_facts(load_inputs(spark, tables_dir)))


def chain_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid day: trading stores, distinct products, transactions, units and turnover."""
    return A.chain_day_totals(valid_facts(load_inputs(spark, tables_dir)))


def product_period_totals(spark: SparkSession, tables_dir: str, day=None, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Every product's uncut totals over the trailing period, across all stores."""
    inputs = load_inputs(spark, tables_dir)
    facts, _ = window_facts(inputs, day, period)
    return A.product_totals(facts)


def receipts_per_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and lines per store and receipt day, from the raw log."""
    return A.receipts_per_store_day(load_inputs(spark, tables_dir).sales)


def non_positive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-quantity lines, returns and lines without quantity, per store and receipt day."""
    return A.non_positive_lines(load_inputs(spark, tables_dir).sales)


def offset_day_shift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose day would move under a UTC conversion, per store and written day."""
    return A.offset_day_shift_audit(load_inputs(spark, tables_dir).sales)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed under another day than their receipt day, per file and receipt day."""
    return A.late_lines(load_inputs(spark, tables_dir).sales)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines occurring more than once, identical in every column, with their number of copies."""
    return A.duplicate_lines(load_inputs(spark, tables_dir).sales)


def quarantine_unreadable_lines(spark: SparkSession, tables_dir: str, side_table: str | None = None) -> DataFrame:
    """Write lines that can never enter a fact to a side table, with the reason; return it."""
    path = side_table or new_run_folder(spark, "quarantine")
    A.quarantine_lines(load_inputs(spark, tables_dir).sales).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a store's resolved price for a product between consecutive listed days."""
    return A.price_change_log(_resolved(load_inputs(spark, tables_dir)))


def price_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day: how many stores list it, lowest and highest price."""
    return A.price_dispersion(_resolved(load_inputs(spark, tables_dir)))


def assortment_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and day with a price file: products listed and products with a usable price."""
    inputs = load_inputs(spark, tables_dir)
    return A.assortment_size(_resolved(inputs), price_file_stores(inputs.prices))


def price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products listed with different prices in one daily file, and the winning (highest) price."""
    found = per_file_product(load_inputs(spark, tables_dir).prices, A.price_conflicts)
    return found.select("store_id", "day", "product_id", "lines", "low", "high")


def price_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price file: name check, lines, empty prices, extra decimals, lines without product."""
    return A.price_text_audit(load_inputs(spark, tables_dir).prices)


def unpriced_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and valid day: sales that vanish from every report for lack of a listing."""
    from shelfrank.operators.facts import batch_lines

    inputs = load_inputs(spark, tables_dir)
    good = _valid_days(inputs)
    from shelfrank.operators.facts import day_prices

    return A.unpriced_sales(batch_lines(inputs.sales, good), day_prices(inputs.prices, good), "day8")


def _span_files(inputs: Inputs) -> DataFrame:
    days = sales_days(inputs.sales)
    files = price_file_stores(inputs.prices)
    return files.where(F.col("day").between(days[0], days[-1])) if days else files.limit(0)


def stores_missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that sold on a day but sent no price file for it, with their lines."""
    inputs = load_inputs(spark, tables_dir)
    return A.stores_missing_prices(A.store_file_lines(inputs.sales), price_file_stores(inputs.prices))


def idle_priced_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with a price file for a day of the sales span but no line in that day's sales files."""
    inputs = load_inputs(spark, tables_dir)
    return A.idle_priced_stores(A.store_file_lines(inputs.sales), _span_files(inputs))


def id_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales store ids that only match a price-file store after trimming and folding case."""
    inputs = load_inputs(spark, tables_dir)
    return A.id_variant_audit(inputs.sales, price_file_stores(inputs.prices))


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: first arrival and its lag behind the day in the name."""
    return A.file_arrival_lag(load_inputs(spark, tables_dir).inbox)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input files delivered more than once under one name."""
    return A.redelivered_files(load_inputs(spark, tables_dir).inbox)


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products sold per store and receipt day (within a few percent)."""
    from shelfrank.operators.sketches import approx_distinct_products as estimate

    return estimate(load_inputs(spark, tables_dir).sales)


def approx_distinct_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated chain-wide receipts per receipt day."""
    from shelfrank.operators.sketches import approx_distinct_receipts as estimate

    return estimate(load_inputs(spark, tables_dir).sales)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of listed prices per day."""
    from shelfrank.operators.sketches import approx_price_quantiles as estimate

    return estimate(_resolved(load_inputs(spark, tables_dir)))


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Products making up at least half a percent of all sales lines, with their line counts."""
    from shelfrank.operators.sketches import frequent_products

    return frequent_products(load_inputs(spark, tables_dir).sales, share)
