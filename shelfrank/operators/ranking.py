"""Grouped sums and top-N lists with one fixed order.

``top_n`` filters ``row_number()`` against a literal, which Spark plans as a
partial per-partition group limit before the shuffle: each map task forwards
at most N rows per group, so a group holding a third of all rows still sends
only N rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import ranking_order


def sum_by(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum one measure by the keys, keeping its name; null when all inputs are null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(measure))


def top_n(df: DataFrame, keys: Sequence[str], measure: str, n: int) -> DataFrame:
    """Each group's first N rows in ranking order, with their 1-based ``rank``.

    Without keys this is one chain-wide list. Ties on the measure are broken
    by product id, so the cut is always the same.
    """
    if n < 1:
        raise ValueError("N must be at least 1")
    window = Window.partitionBy(*keys).orderBy(*ranking_order(measure)) if keys else Window.orderBy(*ranking_order(measure))
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= F.lit(n))
