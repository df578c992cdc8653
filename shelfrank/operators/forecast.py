"""Next-week daily quantity forecast per store and product, from daily facts.

A seasonal-naive model: the forecast for a coming day is the mean quantity
of the same weekday over the trailing weeks of valid history, counting a
valid day without a sale as zero. It is one grouped sum over the history
joined to a table of at most ``horizon`` target days, so it grows with the
facts and never collects them.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType


def weekday_forecast(
    spark: SparkSession, facts: DataFrame, history_days: Sequence[dt.date], end_day: dt.date, horizon: int = 7
) -> DataFrame:
    """Forecast quantity for each of the ``horizon`` days after ``end_day``.

    ``history_days`` are the valid days the facts cover; ``basis_days`` in the
    output tells how many of them share the target day's weekday.
    """
    per_weekday = Counter(d.isoweekday() for d in history_days)
    targets = []
    for k in range(1, horizon + 1):
        t = end_day + dt.timedelta(days=k)
        if per_weekday[t.isoweekday()]:
            targets.append((t.isoweekday(), t, per_weekday[t.isoweekday()]))
    schema = StructType([StructField("weekday", IntegerType()), StructField("day", DateType()), StructField("basis_days", LongType())])
    plan = spark.createDataFrame(targets, schema)
    sums = facts.groupBy("store_id", "product_id", F.dayofweek("day").alias("dow")).agg(F.sum("qty").alias("qty"))
    # dayofweek is 1 = Sunday ... 7 = Saturday; isoweekday is 1 = Monday ... 7 = Sunday.
    sums = sums.withColumn("weekday", ((F.col("dow") + 5) % 7 + 1).cast("int"))
    return sums.join(F.broadcast(plan), "weekday").select(
        "store_id",
        "product_id",
        "day",
        (F.col("qty").cast("double") / F.col("basis_days")).alias("forecast_qty"),
        "basis_days",
    )
