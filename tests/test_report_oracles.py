"""The report queries equal their reference SQL, run independently on DuckDB."""

import pytest

from shelfrank.plans import reports as R
from shelfrank.plans import reports_sql as S
from tests.oracle import assert_same_or_rejected

CASES = [
    (R.daily_store_top_qty, S.DAILY_STORE_TOP_QTY),
    (R.daily_store_top_turnover, S.DAILY_STORE_TOP_TURNOVER),
    (R.daily_global_top_qty, S.DAILY_GLOBAL_TOP_QTY),
    (R.daily_global_top_turnover, S.DAILY_GLOBAL_TOP_TURNOVER),
    (R.period_store_top_qty, S.PERIOD_STORE_TOP_QTY),
    (R.period_store_top_turnover, S.PERIOD_STORE_TOP_TURNOVER),
    (R.period_global_top_qty, S.PERIOD_GLOBAL_TOP_QTY),
    (R.period_global_top_turnover, S.PERIOD_GLOBAL_TOP_TURNOVER),
    (R.exact_daily_global_top_qty, S.EXACT_DAILY_GLOBAL_TOP_QTY),
    (R.exact_daily_global_top_turnover, S.EXACT_DAILY_GLOBAL_TOP_TURNOVER),
    (R.exact_period_store_top_qty, S.EXACT_PERIOD_STORE_TOP_QTY),
    (R.exact_period_store_top_turnover, S.EXACT_PERIOD_STORE_TOP_TURNOVER),
    (R.exact_period_global_top_qty, S.EXACT_PERIOD_GLOBAL_TOP_QTY),
    (R.exact_period_global_top_turnover, S.EXACT_PERIOD_GLOBAL_TOP_TURNOVER),
    (R.product_store_coverage, S.PRODUCT_STORE_COVERAGE),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, tables, query, sql):
    assert_same_or_rejected(lambda: query(spark, tables), tables, sql)
