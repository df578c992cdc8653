"""Distinct counts of ranges of days, against counting the lines of each range."""

from collections import defaultdict

from shelfrank.functions import line_day
from shelfrank.plans import ranges
from shelfrank.plans.inputs import load_inputs, sales_days


def test_every_range_is_within_two_percent(spark, tables):
    sales = load_inputs(spark, tables).sales
    days = sales_days(sales)
    products, receipts = defaultdict(set), defaultdict(set)
    for store, product, tx, day in sales.select("store_id", "product_id", "tx_id", line_day("sold_at")).distinct().collect():
        if store is not None and day is not None and days[0] <= day <= days[-1]:
            for key in ((store, day), (None, day)):
                products[key] |= {product} - {None}
                receipts[key] |= {(store, day, tx)} if tx is not None else set()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in ranges.range_distinct_counts(spark, tables).collect()}
    expected = 0
    span = [days[0].fromordinal(d) for d in range(days[0].toordinal(), days[-1].toordinal() + 1)]
    for store in {s for s, _ in products}:
        for i, first in enumerate(span):
            sold, paid, traded = set(), 0, False
            for last in span[i:]:
                traded |= (store, last) in products
                sold |= products.get((store, last), set())
                paid += len(receipts.get((store, last), ()))
                if traded:
                    expected += 1
                    got = found[store, first, last]
                    assert abs(got[0] - len(sold)) <= 0.02 * len(sold) and abs(got[1] - paid) <= 0.02 * paid
    assert len(found) == expected


def test_later_lines_replace_only_their_day(spark, tmp_path):
    schema = "store_id string, product_id string, tx_id string, sold_at string"
    old = [("s", "1", "1", "20240304T100000+0100"), ("s", "2", "1", "20240306T100000+0100")]
    late = [("s", "2", None, "20240306T100000+0100"), ("s", "3", "2", "20240306T110000+0100"), (None, "9", "9", "20240306T110000+0100")]
    ranges.store_summaries(spark.createDataFrame(old, schema), str(tmp_path))
    ranges.store_summaries(spark.createDataFrame(old + late + late, schema), str(tmp_path), ["2024-03-06"])
    rows = ranges.stored_range_counts(spark, str(tmp_path), "2024-03-04", "2024-03-07").where("store_id = 's'").collect()
    found = {(r.first_day.day, r.last_day.day): (r.est_products, r.est_receipts) for r in rows}
    assert found == {
        (4, 4): (1, 1), (4, 5): (1, 1), (4, 6): (3, 3), (4, 7): (3, 3), (5, 6): (2, 2), (5, 7): (2, 2), (6, 6): (2, 2), (6, 7): (2, 2),
    }
