"""The writing daily jobs and rolling reports equal their reference SQL on DuckDB."""

import pytest

from shelfrank.plans import reports as R
from shelfrank.plans import reports_sql as S
from shelfrank.plans import runs
from tests.oracle import assert_same_or_rejected

CASES = [
    (runs.run_day, S.RUN_DAY),
    (runs.publish_daily_reports, S.PUBLISH_DAILY_REPORTS),
    (runs.publish_period_reports, S.PUBLISH_PERIOD_REPORTS),
    (R.single_store_reports, S.SINGLE_STORE_REPORTS),
    (runs.backfill_daily_reports, S.BACKFILL_DAILY_REPORTS),
    (runs.replay_days, S.REPLAY_DAYS),
    (R.rolling_period_store_top_qty, S.ROLLING_PERIOD_STORE_TOP_QTY),
    (R.rolling_period_store_top_turnover, S.ROLLING_PERIOD_STORE_TOP_TURNOVER),
    (R.rolling_period_global_top_qty, S.ROLLING_PERIOD_GLOBAL_TOP_QTY),
    (R.rolling_period_global_top_turnover, S.ROLLING_PERIOD_GLOBAL_TOP_TURNOVER),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_matches_sql(spark, tables, query, sql):
    assert_same_or_rejected(lambda: query(spark, tables), tables, sql)


MORE = [(R.top_list_changes, S.TOP_LIST_CHANGES), (R.cascade_gap, S.CASCADE_GAP)]


@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_changes_and_gap_match_sql(spark, tables, query, sql):
    assert_same_or_rejected(lambda: query(spark, tables), tables, sql)


def test_export_matches_sql(spark, sf_small):
    from tests.oracle import assert_same

    assert_same(runs.export_report_files(spark, sf_small), sf_small, S.EXPORT_REPORT_FILES)
