"""The audit, source and fact queries equal their reference SQL on DuckDB."""

import pytest

from shelfrank.plans import audits as Q
from shelfrank.plans import audits_sql as S
from shelfrank.plans import reports_sql as R
from tests.oracle import assert_same_or_rejected

CASES = [
    (Q.validate_sales_batches, R.VALIDATE_SALES_BATCHES),
    (Q.read_sales_batch, R.READ_SALES_BATCH),
    (Q.read_price_files, R.READ_PRICE_FILES),
    (Q.resolve_prices_query, R.RESOLVE_PRICES),
    (Q.store_roster, R.STORE_ROSTER),
    (Q.trailing_history, R.TRAILING_HISTORY),
    (Q.store_day_totals, S.STORE_DAY_TOTALS),
    (Q.chain_day_totals, S.CHAIN_DAY_TOTALS),
    (Q.product_period_totals, S.PRODUCT_PERIOD_TOTALS),
    (Q.receipts_per_store_day, S.RECEIPTS_PER_STORE_DAY),
    (Q.non_positive_lines, S.NON_POSITIVE_LINES),
    (Q.offset_day_shift_audit, S.OFFSET_DAY_SHIFT_AUDIT),
    (Q.late_lines, S.LATE_LINES),
    (Q.duplicate_lines, S.DUPLICATE_LINES),
    (Q.quarantine_unreadable_lines, S.QUARANTINE_UNREADABLE_LINES),
    (Q.price_change_log, S.PRICE_CHANGE_LOG),
    (Q.price_dispersion, S.PRICE_DISPERSION),
    (Q.assortment_size, S.ASSORTMENT_SIZE),
    (Q.price_conflicts, S.PRICE_CONFLICTS),
    (Q.price_text_audit, S.PRICE_TEXT_AUDIT),
    (Q.unpriced_sales, S.UNPRICED_SALES),
    (Q.stores_missing_prices, S.STORES_MISSING_PRICES),
    (Q.idle_priced_stores, S.IDLE_PRICED_STORES),
    (Q.id_variant_audit, S.ID_VARIANT_AUDIT),
    (Q.file_arrival_lag, S.FILE_ARRIVAL_LAG),
    (Q.redelivered_files, S.REDELIVERED_FILES),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, tables, query, sql):
    assert_same_or_rejected(lambda: query(spark, tables), tables, sql)


@pytest.mark.parametrize("query", [Q.resolve_prices_query, Q.price_conflicts, Q.price_change_log])
def test_price_file_names_are_parsed_once_per_file(spark, sf_tiny, capsys, query):
    """No test of a name is left where the lines are read."""
    query(spark, sf_tiny).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert scans and not [line for line in scans if "CASE WHEN" in line]
