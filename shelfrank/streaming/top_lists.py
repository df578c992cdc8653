"""Every store's top N lists, kept current while sales and prices stream in.

Sales and price lines form one stream. Each micro-batch adds its partial totals
(see ``shelfrank.streaming.totals``) and then ranks the days that it touched anew,
replacing their lists. A batch repeated after a failure writes the same totals and
lists again, so a restart neither loses nor double-counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions import line_day, price_amount
from shelfrank.operators.ranking import top_n
from shelfrank.schemas import PRICE_TYPE
from shelfrank.sinks import filesystem as fsys
from shelfrank.streaming.jobs import read_priced_totals

KEYS = ["store_id", "product_id", "day"]
LISTS = (
    "measure string, store_id string, rank int, product_id string, n_tx bigint, qty bigint, turnover decimal(38,2), day date"
)


def rank_totals(totals: DataFrame, n: int) -> DataFrame:
    """Each store's top N products of each day, by quantity and by turnover."""
    lists = [
        top_n(totals, ["store_id", "day"], measure, n).select(
            F.lit(measure).alias("measure"), "store_id", F.col("rank").cast("int").alias("rank"), "product_id", "n_tx", "qty", "turnover", "day"
        )
        for measure in ("qty", "turnover")
    ]
    return lists[0].unionAll(lists[1])


def start_top_lists(lines: DataFrame, prices: DataFrame, state_dir: str, n: int, once: bool = True) -> StreamingQuery:
    """Keep the lists under ``<state_dir>/lists`` current; ``prices`` has the store and day of each line.

    A line counts on its receipt day however late it comes, and a price that arrives
    after the sales still prices them. With ``once`` the stream ends when all that
    has arrived is in the lists; otherwise it goes on, a batch a minute.
    """
    sold = lines.select(
        "store_id", "product_id", line_day("sold_at").alias("day"), "tx_id", "qty",
        F.lit(None).cast(PRICE_TYPE).alias("price"), F.lit(True).alias("is_sale"),
    )
    listed = prices.select(
        "store_id", "product_id", "day", F.lit(None).cast("string").alias("tx_id"), F.lit(None).cast("bigint").alias("qty"),
        price_amount("price").alias("price"), F.lit(False).alias("is_sale"),
    )
    both = sold.unionByName(listed).dropna(subset=KEYS)
    sums = {"n_tx": F.count("tx_id"), "qty": F.sum("qty"), "price": F.max("price")}

    def update(batch: DataFrame, batch_id: int) -> None:
        # Every read of the batch reads and parses its files again, so its sales and prices are summed in one pass.
        spark = batch.sparkSession
        summed = batch.groupBy(*KEYS, "is_sale").agg(*(how.alias(name) for name, how in sums.items()))
        summed.write.mode("overwrite").parquet(f"{state_dir}/added")
        added = spark.read.schema(summed.schema).parquet(f"{state_dir}/added")
        for kind, rows, measures in (("sales", added.where("is_sale"), ["n_tx", "qty"]), ("prices", added.where("not is_sale"), ["price"])):
            rows.select(*KEYS, *measures).write.mode("overwrite").parquet(f"{state_dir}/{kind}/batch={batch_id}")
        days = [r["day"] for r in added.select("day").distinct().collect()]  # one row per calendar day
        totals = read_priced_totals(spark, f"{state_dir}/sales", f"{state_dir}/prices").where(F.col("day").isin(days))
        # Both measures rank the same totals: store them once. The next batch replaces them.
        totals.write.mode("overwrite").parquet(f"{state_dir}/touched")
        (
            rank_totals(spark.read.schema(totals.schema).parquet(f"{state_dir}/touched"), n)
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{state_dir}/lists")
        )

    writer = both.writeStream.option("checkpointLocation", f"{state_dir}/progress").foreachBatch(update)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def read_top_lists(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lists as they are now: measure, day, store_id, rank and the product's totals."""
    path = f"{state_dir}/lists"
    found = spark.read.schema(LISTS).parquet(path) if fsys.exists(spark, path) else spark.createDataFrame([], LISTS)
    return found.select("measure", "day", "store_id", "rank", "product_id", "n_tx", "qty", "turnover")
