"""Late files, repaired days and pairs on a receipt: reference SQL, restarts, and rows made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from shelfrank.plans import runs
from shelfrank.schemas import INBOX_FILE, PRICE_LINE, SALES_LINE

DAYS = [dt.date(2024, 3, 4) + dt.timedelta(k) for k in range(10)]


def _line(day, tx="1", store="north", product="tea", qty=1, file_day=None):
    return tx, f"{day:%Y%m%d}T090000+0100", store, product, qty, f"transactions_{file_day or day:%Y%m%d}.data"


def _write(spark, folder, lines, arrivals=()):
    prices = [(f"reference_prod-north_{d:%Y%m%d}.data", p, "2.00") for d in DAYS for p in ("tea", "milk")]
    for name, rows, schema in (("till_lines", lines, SALES_LINE), ("price_lines", prices, PRICE_LINE), ("inbox_files", arrivals, INBOX_FILE)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_day_that_fails_later_leaves_the_period_reports(spark, tmp_path):
    good = [_line(DAYS[0]), _line(DAYS[1], qty=100)]
    tables, warehouse = _write(spark, tmp_path / "tables", good), str(tmp_path / "wh")
    runs.run_day(spark, tables, DAYS[1], warehouse=warehouse)
    # A line of another day turns up in a stored day's file; the first day's file is archived meanwhile.
    _write(spark, tmp_path / "tables", [good[1], _line(DAYS[0], file_day=DAYS[1]), _line(DAYS[2], qty=4)])
    rows = runs.run_day(spark, tables, DAYS[2], warehouse=warehouse).collect()
    periods = [r for r in rows if r.report.startswith("period")]
    assert len(periods) == 4 and {r.qty for r in periods if r.qty is not None} == {5}
    kept = runs.stored_window(spark, tables, DAYS[2], warehouse=warehouse).collect()
    assert {(r.day, r.qty) for r in kept} == {(DAYS[0], 1), (DAYS[2], 4)}


def _plain_pairs(lines, n):
    receipts = defaultdict(set)
    for tx, sold_at, store, product, *_ in lines:
        receipts[store, sold_at[:8], tx].add(product)
    together, alone = defaultdict(Counter), Counter()
    for (store, *_), products in receipts.items():
        together[store].update(itertools.combinations(sorted(products), 2))
        alone.update((store, p) for p in products)
    for store, counts in together.items():
        best = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:n]
        yield from ((store, k, a, b, c, alone[store, a], alone[store, b]) for k, ((a, b), c) in enumerate(best, 1))
