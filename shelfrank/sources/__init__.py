"""Readers for the chain's inputs: landed tables and raw pipe-delimited files."""

from shelfrank.sources.delimited import read_delimited, read_price_files, read_sales_files
from shelfrank.sources.tables import inbox_files, price_lines, read_table, sales_lines

__all__ = [
    "inbox_files",
    "price_lines",
    "read_delimited",
    "read_price_files",
    "read_sales_files",
    "read_table",
    "sales_lines",
]
