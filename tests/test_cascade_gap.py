"""The cascade gap counts what the cascaded lists share with, and miss of, the exact lists."""

from shelfrank.plans import reports as R

PAIRS = {
    "daily_global_qty": (R.daily_global_top_qty, R.exact_daily_global_top_qty),
    "period_store_turnover": (R.period_store_top_turnover, R.exact_period_store_top_turnover),
    "period_global_qty": (R.period_global_top_qty, R.exact_period_global_top_qty),
}


def _lists(df):
    out = {}
    for r in df.collect():
        store = r["store_id"] if "store_id" in df.columns else None
        out.setdefault(store, set()).add(r["product_id"])
    return out


def test_gap_matches_lists(spark, sf_tiny):
    gap = {(r.report, r.store_id): (r.overlap, r.missing) for r in R.cascade_gap(spark, sf_tiny, n=5).collect()}
    assert len({r for r, _ in gap}) == 6
    for name, (cascade_q, exact_q) in PAIRS.items():
        cascade = _lists(cascade_q(spark, sf_tiny, n=5))
        exact = _lists(exact_q(spark, sf_tiny, n=5))
        for store in set(cascade) | set(exact):
            c, e = cascade.get(store, set()), exact.get(store, set())
            assert gap[(name, store)] == (len(c & e), len(e - c))


def test_rolling_gap_is_the_gap_of_each_end_day(spark, sf_small):
    from shelfrank.plans.reports import cascade_gap, exact_rolling_gap

    # Short lists, so that the cascade does lose products.
    rows = exact_rolling_gap(spark, sf_small, n=5).collect()
    assert any(r.missing for r in rows)
    days = sorted({r.end_day for r in rows})
    for day in (days[4], days[-1]):
        want = {tuple(r) for r in cascade_gap(spark, sf_small, day, n=5).collect() if r.report.startswith("period")}
        assert {tuple(r)[1:] for r in rows if r.end_day == day} == want
    assert not any(r.missing for r in rows if r.end_day == days[0] and r.store_id)
