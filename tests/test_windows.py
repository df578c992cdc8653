"""Totals that move on day by day equal sums over the whole window."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from shelfrank.plans import windows
from shelfrank.plans.reports_sql import LONG_WINDOW_LEADERS
from shelfrank.schemas import FACTS
from shelfrank.sinks.tables import FactTable
from tests.oracle import assert_same_or_rejected

FIRST = dt.date(2024, 1, 1)


def _day(k):
    return FIRST + dt.timedelta(days=k)


def _made_up_facts(days):
    """Sales and returns, some without a quantity or a price, of products that come and go."""
    rng = random.Random(4)
    rows = []
    for k in days:
        for store in ("north", "south"):
            for product in rng.sample(range(k // 10, k // 10 + 12), 6):
                qty = rng.choice([None, -2, 0, 3, 5])
                price = rng.choice([None, Decimal("1.25"), Decimal("9.99")])
                rows.append((store, str(product), _day(k), 1, qty, None if None in (qty, price) else qty * price))
    return rows


def _sums(rows, end, period):
    out = defaultdict(lambda: [None, None])
    for store, product, day, _, *values in rows:
        if 0 <= (end - day).days < period:
            both = out[store, product]
            both[:] = [a if b is None else b + (a or 0) for a, b in zip(both, values, strict=True)]
    return {k: tuple(v) for k, v in out.items()}


def _found(totals, end):
    return {(r.store_id, r.product_id): (r.qty, r.turnover) for r in totals.read([end]).collect()}


def test_ninety_day_window_reads_two_days_a_step(spark, tmp_path):
    rows = _made_up_facts(k for k in range(96) if k != 93)
    facts = FactTable(spark, str(tmp_path))
    facts.write_days(spark.createDataFrame(rows, FACTS), {r[2] for r in rows})
    totals = windows.TrailingTotals(spark, str(tmp_path), 90)
    assert len(totals.advance(_day(91))) == 90
    assert totals.advance(_day(92)) == [_day(92), _day(2)]
    # A day without facts only lets the oldest one go; a skipped end day is caught up.
    assert totals.advance(_day(93)) == [_day(3)]
    assert totals.advance(_day(95)) == [_day(94), _day(95), _day(4), _day(5)]
    assert totals.advance(_day(95)) == []
    for k in (91, 92, 93, 95):
        assert _found(totals, _day(k)) == _sums(rows, _day(k), 90), k


def test_replaced_facts_are_summed_afresh(spark, tmp_path):
    rows = _made_up_facts(range(12))
    facts = FactTable(spark, str(tmp_path))
    facts.write_days(spark.createDataFrame(rows, FACTS), {r[2] for r in rows})
    totals = windows.TrailingTotals(spark, str(tmp_path), 5)
    for k in (8, 9):
        totals.advance(_day(k))
    # Late lines change a day that is about to leave the window: what was added can't be taken back.
    late = [("north", "late", _day(5), 1, 40, Decimal("40.00"))]
    rows = [r for r in rows if r[2] != _day(5)] + late
    facts.write_day(spark.createDataFrame(late, FACTS), _day(5))
    assert len(totals.advance(_day(10))) == 5
    assert len(totals.advance(_day(9))) == 5
    for k in (9, 10):
        assert _found(totals, _day(k)) == _sums(rows, _day(k), 5), k


def test_two_week_lists_match_sql(spark, tables):
    assert_same_or_rejected(lambda: windows.long_window_leaders(spark, tables), tables, LONG_WINDOW_LEADERS)
