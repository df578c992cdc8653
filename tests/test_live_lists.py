"""Top lists of a stream, against the batch lists and after each delivery."""

import random

from pyspark.sql import functions as F

from shelfrank.operators.batches import valid_days
from shelfrank.plans import reports, streams
from shelfrank.plans.inputs import load_inputs
from shelfrank.streaming import top_lists


def test_lists_equal_the_batch_reports(spark, sf_tiny):
    sales = load_inputs(spark, sf_tiny).sales
    day = valid_days(sales, ["2024-03-20", "2024-03-21", "2024-03-22"])[-1]
    live = streams.live_top_lists(spark, sf_tiny).where(F.col("day") == F.lit(day))
    columns = ["store_id", "rank", "product_id", "n_tx", "qty", "turnover"]
    for measure, report in (("qty", reports.daily_store_top_qty), ("turnover", reports.daily_store_top_turnover)):
        expected = sorted(map(tuple, report(spark, sf_tiny, day).select(columns).collect()))
        assert expected and sorted(map(tuple, live.where(F.col("measure") == measure).select(columns).collect())) == expected


def test_lists_follow_each_delivery_and_restart(spark, tmp_path):
    rng = random.Random(2)
    inbox, state = tmp_path / "inbox", str(tmp_path / "state")
    sale = "store_id string, product_id string, sold_at string, tx_id string, qty bigint"
    price = "store_id string, product_id string, day date, price string"
    for name, schema in (("sales", sale), ("prices", price)):
        spark.createDataFrame([], schema).write.parquet(str(inbox / name))
    units, prices = {}, {}
    for step in range(4):
        # Made-up sales; returns may push a product out of a list, and some prices come after the sales.
        lines = [
            (rng.choice("ab"), str(rng.randrange(6)), f"2024030{rng.randrange(4 if step else 1, 6)}T100000+0100", "1", rng.randrange(-9, 20))
            for _ in range(40)
        ]
        spark.createDataFrame(lines, sale).coalesce(1).write.mode("append").parquet(str(inbox / "sales"))
        listed = [(s, str(2 * step + k), f"2024-03-0{d}", f"{rng.randrange(1, 9)}.50") for s in "ab" for k in (0, 1) for d in range(1, 6)]
        rows = spark.createDataFrame(listed, "store_id string, product_id string, day string, price string")
        rows.withColumn("day", F.to_date("day")).coalesce(1).write.mode("append").parquet(str(inbox / "prices"))
        for store, product, at, _, qty in lines:
            units.setdefault((store, int(at[7]), product), []).append(qty)
        prices |= {(s, int(d[-1]), p): float(x) for s, p, d, x in listed}

        streams_of = [spark.readStream.schema(s).parquet(str(inbox / n)) for n, s in (("sales", sale), ("prices", price))]
        query = top_lists.start_top_lists(*streams_of, state, 3)
        query.awaitTermination()
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(lines) + len(listed)  # each is read once
        expected = set()
        for store, day in {key[:2] for key in units}:
            sold = [(p, sum(q), sum(q) * prices[s, d, p]) for (s, d, p), q in units.items() if (s, d) == (store, day) and (s, d, p) in prices]
            for at, measure in ((1, "qty"), (2, "turnover")):
                best = sorted(sold, key=lambda row: (-row[at], row[0]))[:3]
                expected |= {(measure, day, store, rank + 1, p, q, t) for rank, (p, q, t) in enumerate(best)}
        found = top_lists.read_top_lists(spark, state).collect()
        assert {(r.measure, r.day.day, r.store_id, r.rank, r.product_id, r.qty, float(r.turnover)) for r in found} == expected
        assert len(found) == len(expected)
