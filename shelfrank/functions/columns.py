"""Built-in column expressions, kept JVM-side so they stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.schemas import PRICE_TYPE

# Name of a sales file: transactions_<yyyyMMdd><any suffix>.data
SALES_FILE_PATTERN = r"^transactions_([0-9]{8}).*\.data$"
# Name of a price file: reference_prod-<store id>_<yyyyMMdd>.data; the store
# id is everything before the last _<8 digits>.data, underscores included.
PRICE_FILE_PATTERN = r"^reference_prod-(.+)_([0-9]{8})\.data$"


def as_date(day: str | dt.date) -> dt.date:
    """Accept a day as a date, ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    if isinstance(day, dt.date):
        return day
    text = day.strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def day_digits(day: str | dt.date) -> str:
    """The ``yyyyMMdd`` form used in file names."""
    return as_date(day).strftime("%Y%m%d")


def _digits_to_date(digits: Column) -> Column:
    """Eight digits ``yyyyMMdd`` as a calendar date; null when absent or no valid date.

    The digits are rearranged as ``yyyy-MM-dd`` and cast, which validates the
    calendar (no 30 February) without a per-row formatter.
    """
    iso = F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"), F.substring(digits, 7, 2))
    return F.when(digits.rlike("^[0-9]{8}$"), iso.try_cast("date"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_day(sold_at: Column | str = "sold_at") -> Column:
    """Business day of a receipt: the first 8 characters of its time, as written.

    The UTC offset is ignored on purpose; converting to an instant would move
    late-evening receipts of stores east of UTC onto another day.
    """
    return _digits_to_date(F.substring(_col(sold_at), 1, 8))


# Receipt time with a readable local wall-clock prefix yyyyMMddTHHmmss.
LOCAL_TIME_PATTERN = r"^[0-9]{8}T[0-9]{6}"


def local_receipt_time(sold_at: Column | str = "sold_at") -> Column:
    """The receipt's wall-clock time as written (offset ignored), null when unreadable.

    It never passes through an instant, so the session's time zone and its
    clock changes have no say in it.
    """
    col = _col(sold_at)
    day, time = [F.substring(col, a, n) for a, n in ((1, 4), (5, 2), (7, 2))], [F.substring(col, a, 2) for a in (10, 12, 14)]
    text = F.concat_ws(" ", F.concat_ws("-", *day), F.concat_ws(":", *time))
    return F.when(col.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def is_sales_file(src_file: Column | str = "src_file") -> Column:
    """Whether a name has the sales-file form ``transactions_<8 digits>….data``."""
    col = _col(src_file)
    return col.startswith("transactions_") & col.endswith(".data") & F.substring(col, 14, 8).rlike("^[0-9]{8}$")


def sales_file_day(src_file: Column | str = "src_file") -> Column:
    """The day in a sales file name, or null when the name has no valid day.

    Same result as matching ``SALES_FILE_PATTERN``, with fixed-position string
    tests instead of a regular expression per line.
    """
    col = _col(src_file)
    return F.when(col.startswith("transactions_") & col.endswith(".data"), _digits_to_date(F.substring(col, 14, 8)))


_PRICE_PREFIX = "reference_prod-"
_PRICE_SUFFIX_LEN = len("_yyyyMMdd.data")


def is_price_file(src_file: Column | str = "src_file") -> Column:
    """Whether a name matches ``PRICE_FILE_PATTERN``, tested by position.

    The store part is everything between the prefix and the fixed-length
    ``_<8 digits>.data`` suffix; like the pattern's ``.+``, it must be non-empty
    and hold no line break.
    """
    col = _col(src_file)
    n = F.length(col)
    return (
        col.startswith(_PRICE_PREFIX)
        & col.endswith(".data")
        & (n >= len(_PRICE_PREFIX) + 1 + _PRICE_SUFFIX_LEN)
        & (F.substring(col, -_PRICE_SUFFIX_LEN, 1) == "_")
        & F.substring(col, -_PRICE_SUFFIX_LEN + 1, 8).rlike("^[0-9]{8}$")
        & ~_store_part(col).contains("\n")
    )


def _store_part(col: Column) -> Column:
    return col.substr(F.lit(len(_PRICE_PREFIX) + 1), F.length(col) - F.lit(len(_PRICE_PREFIX) + _PRICE_SUFFIX_LEN))


def price_file_store(src_file: Column | str = "src_file") -> Column:
    """The store id in a price file name (the whole group before the day)."""
    col = _col(src_file)
    return F.when(is_price_file(col), _store_part(col))


def price_file_digits(src_file: Column | str = "src_file") -> Column:
    """The eight day digits of a price file name, null when the name does not match."""
    col = _col(src_file)
    return F.when(is_price_file(col), F.substring(col, -_PRICE_SUFFIX_LEN + 1, 8))


def price_file_day(src_file: Column | str = "src_file") -> Column:
    """The day of a price file name as a date, null when absent or invalid.

    The name is tested once; taking the parts of ``price_file_digits`` would test it for each part.
    """
    col = _col(src_file)
    parts = [F.substring(col, start, n) for start, n in ((-13, 4), (-9, 2), (-7, 2))]
    return F.when(is_price_file(col), F.concat_ws("-", *parts).try_cast("date"))


def day8_to_date(digits: Column | str) -> Column:
    """A ``yyyyMMdd`` string as a date, null unless eight digits of a valid date."""
    return _digits_to_date(_col(digits))


def price_amount(price: Column | str = "price") -> Column:
    """Price text as an exact decimal, rounded half up to cents; unreadable text is null."""
    col = F.col(price) if isinstance(price, str) else price
    return col.try_cast(PRICE_TYPE)


def ranking_order(measure: str) -> list[Column]:
    """Order of every top-N list: the measure descending with nulls last, then
    product id ascending by code point, so ties are always cut the same way."""
    return [F.col(measure).desc_nulls_last(), F.col("product_id").asc()]
