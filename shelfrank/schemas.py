"""Explicit schemas for every table the library reads or writes.

Types are never inferred: ids stay opaque text (``007`` and ``7`` are two
products), quantities are whole numbers and money is an exact decimal.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Unit prices keep cents; a price with more digits is rounded half up.
PRICE_TYPE = DecimalType(12, 2)
# Turnover is price x quantity; sums keep the widest decimal Spark allows.
TURNOVER_TYPE = DecimalType(38, 2)

# One line of a daily sales file, tagged with the file it came from.
SALES_LINE = StructType(
    [
        StructField("tx_id", StringType()),
        StructField("sold_at", StringType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("qty", LongType()),
        StructField("src_file", StringType()),
    ]
)

# The columns of a raw pipe-delimited sales file, which has no header.
SALES_FILE = StructType(SALES_LINE.fields[:5])

# One line of a store's daily price file, price as the text written.
PRICE_LINE = StructType(
    [
        StructField("src_file", StringType()),
        StructField("product_id", StringType()),
        StructField("price", StringType()),
    ]
)

# The columns of a raw pipe-delimited price file, which has no header.
PRICE_FILE = StructType(PRICE_LINE.fields[1:])

# One arrival of an input file in the inbox log.
INBOX_FILE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("kind", StringType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)

# Priced daily facts: one row per store, product and day.
FACTS = StructType(
    [
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("day", DateType()),
        StructField("n_tx", LongType()),
        StructField("qty", LongType()),
        StructField("turnover", TURNOVER_TYPE),
    ]
)

# The long form shared by all eight published reports.
REPORT_ROWS = StructType(
    [
        StructField("report", StringType()),
        StructField("store_id", StringType()),
        StructField("rank", IntegerType()),
        StructField("product_id", StringType()),
        StructField("qty", LongType()),
        StructField("turnover", TURNOVER_TYPE),
    ]
)

MEASURES = ("qty", "turnover")
