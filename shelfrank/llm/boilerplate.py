"""Removal of boilerplate lines by their share of a site's pages.

A navigation bar, footer or notice stands on a large share of one host's pages,
while the same words may be ordinary text elsewhere. So each line is judged
against its own host: pages holding the line / pages of the host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.common import broadcast_if_small, column, free_name, stored


def boilerplate_lines(
    pages: DataFrame, *, text: str = "text", host: str = "source", ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Hashes of each host's boilerplate lines: host, lines (array of long).

    A line counts once per page, and blank lines never count. It is boilerplate
    when more than ``ratio`` of the host's pages hold it, which bounds the array by
    (mean lines per page) / ``ratio``. On small hosts that share is a page or two, which
    may just be copies: there more than 2 + ``ratio`` * pages must hold the line, up to
    ``min_pages`` at most. So a menu on three pages of a four-page host goes.
    """
    rows = pages.select(column(pages, host).alias("host"), column(pages, text).alias("text")).where(
        "host is not null and text is not null"
    )
    counted = (
        rows.select("host", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
        .where(F.trim("line") != "")
        .groupBy("host", F.xxhash64("line").alias("line"))
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") > 2)
    )
    totals = rows.groupBy("host").agg(F.count("*").alias("total"))
    return (
        counted.join(totals, "host")
        .where(F.col("pages") > ratio * F.col("total"))
        .where((F.col("pages") >= min_pages) | (F.col("pages") > 2 + ratio * F.col("total")))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame,
    *,
    text: str = "text",
    host: str = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
    keep_copies: bool = True,
    dropped: str = "n_dropped",
) -> DataFrame:
    """All pages with their boilerplate lines removed, and how many lines went.

    The result has the input's columns, ``text`` rewritten, and a long column
    ``dropped`` (with underscores added if the name is taken). The rest of a text
    is unchanged. A page of which nothing but blank lines would be left is a copy of
    others: it keeps its text, to be judged as a whole, unless ``keep_copies`` is
    false. Null texts stay null, and a page without a host or with an empty text is
    left as it is. Repeated rows are separate pages.
    """
    common = broadcast_if_small(
        stored(boilerplate_lines(pages, text=text, host=host, ratio=ratio, min_pages=min_pages), "boilerplate"), 10_000
    )
    bad, kept = free_name(pages, "boilerplate"), free_name(pages, "kept_lines")
    dropped = free_name(pages, dropped)
    common = common.select(F.col("host").alias(bad + "_host"), F.col("lines").alias(bad))
    joined = pages.join(common, column(pages, host) == F.col(bad + "_host"), "left")
    body = column(joined, text)
    lines = F.split(body, "\n")
    joined = joined.withColumn(
        kept,
        F.when(F.col(bad).isNotNull(), F.filter(lines, lambda x: ~F.array_contains(F.col(bad), F.xxhash64(x)))),
    )
    clean = F.array_join(F.col(kept), "\n")
    framed = F.col(kept).isNotNull()
    if keep_copies:
        framed &= F.exists(kept, lambda x: F.trim(x) != "")
    return joined.select(
        *[F.when(framed, clean).otherwise(body).alias(c) if c == text else column(joined, c) for c in pages.columns],
        F.when(framed, F.size(lines) - F.size(kept)).otherwise(0).cast("long").alias(dropped),
    )
