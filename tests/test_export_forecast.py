"""Exported report files round-trip to the published rows; the forecast equals a brute-force mean."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from shelfrank.plans import runs
from shelfrank.session import new_run_folder


def test_exported_files_round_trip(spark, sf_tiny):
    warehouse = new_run_folder(spark, "test-export")
    out = os.path.join(warehouse, "files")
    counts = {r.path: r.n_rows for r in runs.export_report_files(spark, sf_tiny, warehouse=warehouse, out_dir=out).collect()}
    published = runs.run_day(spark, sf_tiny, warehouse=warehouse).collect()
    by_file = defaultdict(list)
    for r in published:
        by_file[(r.report, r.store_id)].append(r)
    from shelfrank.sinks.report_files import file_name

    seen = 0
    for (report, store), rows in by_file.items():
        path = file_name(report, store, dt.date(2024, 3, 24), 100, 7)
        with open(os.path.join(out, path), encoding="utf-8") as f:
            lines = f.read().splitlines()
        header = lines[0].split("|")
        assert header[-1] == "rank"
        ranks = [int(line.split("|")[-1]) for line in lines[1:]]
        assert ranks == sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        measure = "qty" if report.endswith("qty") else "turnover"
        col = header.index(measure)
        want = {r.rank: getattr(r, measure) for r in rows}
        for line in lines[1:]:
            cells = line.split("|")
            value = cells[col]
            expected = want[int(cells[-1])]
            assert (value == "" and expected is None) or value == str(expected)
        assert counts[path] == len(rows)
        seen += 1
    assert all(n == 0 for p, n in counts.items() if not any(p == file_name(r, s, dt.date(2024, 3, 24), 100, 7) for r, s in by_file))
    assert len(counts) >= seen


def test_forecast_equals_weekday_means(spark, sf_tiny):
    warehouse = new_run_folder(spark, "test-forecast")
    got = {(r.store_id, r.product_id, r.day): (r.forecast_qty, r.basis_days)
           for r in runs.forecast_daily_qty(spark, sf_tiny, warehouse=warehouse).collect()}
    facts = runs.backfill_daily_facts(spark, sf_tiny).collect()
    end = max(r.day for r in facts)
    valid = sorted({r.day for r in facts if end - dt.timedelta(days=27) <= r.day <= end})
    sums = defaultdict(int)
    for r in facts:
        if r.day in valid and r.qty is not None:
            sums[(r.store_id, r.product_id, r.day.isoweekday())] += r.qty
    present = {(r.store_id, r.product_id, r.day.isoweekday()) for r in facts if r.day in valid}
    want = {}
    for k in range(1, 8):
        target = end + dt.timedelta(days=k)
        basis = sum(1 for d in valid if d.isoweekday() == target.isoweekday())
        if not basis:
            continue
        for (store, product, wd) in present:
            if wd == target.isoweekday():
                want[(store, product, target)] = (sums[(store, product, wd)] / basis, basis)
    assert set(got) == set(want)
    for key, (value, basis) in want.items():
        assert abs(got[key][0] - value) < 1e-9 and got[key][1] == basis
