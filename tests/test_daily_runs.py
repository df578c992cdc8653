"""The writing daily jobs give the same rows as the report queries, and reruns change nothing."""

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.batches import BatchRejected
from shelfrank.operators.reports import to_report_rows
from shelfrank.plans import reports as R
from shelfrank.plans import runs
from shelfrank.session import new_run_folder

DIRECT = {
    "daily_store_qty": R.daily_store_top_qty,
    "daily_store_turnover": R.daily_store_top_turnover,
    "daily_global_qty": R.daily_global_top_qty,
    "daily_global_turnover": R.daily_global_top_turnover,
    "period_store_qty": R.period_store_top_qty,
    "period_store_turnover": R.period_store_top_turnover,
    "period_global_qty": R.period_global_top_qty,
    "period_global_turnover": R.period_global_top_turnover,
}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _direct(spark, tables):
    out = None
    for name, query in DIRECT.items():
        part = to_report_rows(name, query(spark, tables))
        if name.startswith("daily_store"):
            pass
        elif name.endswith("_qty"):
            part = part.withColumn("turnover", F.lit(None).cast("decimal(38,2)"))
        else:
            part = part.withColumn("qty", F.lit(None).cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def test_run_day_equals_report_queries_and_reruns_identically(spark, sf_tiny):
    warehouse = new_run_folder(spark, "test-run")
    first = _rows(runs.run_day(spark, sf_tiny, warehouse=warehouse))
    assert first == _rows(_direct(spark, sf_tiny))
    again = _rows(runs.run_day(spark, sf_tiny, warehouse=warehouse))
    assert again == first


def test_rerun_equals_backfill(spark, sf_tiny):
    a = _rows(runs.backfill_daily_facts(spark, sf_tiny))
    b = _rows(runs.rerun_day(spark, sf_tiny))
    assert a == b
    keys = [(r[0], r[1], r[2]) for r in b]
    assert len(keys) == len(set(keys))


def test_failed_day_writes_nothing(spark, sf_tiny):
    warehouse = new_run_folder(spark, "test-fail")
    with pytest.raises(BatchRejected):
        runs.run_day(spark, sf_tiny, day="2024-03-19", warehouse=warehouse)
    from shelfrank.sinks import filesystem

    assert not filesystem.exists(spark, warehouse)


def test_replay_matches_single_runs_on_last_day(spark, sf_tiny):
    replay = runs.replay_days(spark, sf_tiny)
    last = replay.agg(F.max("day")).collect()[0][0]
    from_replay = _rows(replay.where(F.col("day") == last).drop("day"))
    assert from_replay == _rows(runs.run_day(spark, sf_tiny, day=last))


def test_backfill_reports_equal_daily_publish(spark, sf_tiny):
    all_days = runs.backfill_daily_reports(spark, sf_tiny)
    last = all_days.agg(F.max("day")).collect()[0][0]
    got = _rows(all_days.where(F.col("day") == last).drop("day"))
    assert got == _rows(runs.publish_daily_reports(spark, sf_tiny, day=last))
