"""Column expressions shared by the operators: days, file names, prices, ranking order."""

from shelfrank.functions.columns import (
    as_date,
    day8_to_date,
    day_digits,
    is_price_file,
    is_sales_file,
    line_day,
    price_amount,
    price_file_day,
    price_file_digits,
    price_file_store,
    ranking_order,
    sales_file_day,
)

__all__ = [
    "as_date",
    "day8_to_date",
    "day_digits",
    "is_price_file",
    "is_sales_file",
    "line_day",
    "price_amount",
    "price_file_day",
    "price_file_digits",
    "price_file_store",
    "ranking_order",
    "sales_file_day",
]
