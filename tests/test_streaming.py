"""Streaming ingest and running totals on made-up sales files delivered in steps."""

import os
import shutil
import tempfile

import pytest

from shelfrank.plans import streams, streams_sql
from shelfrank.streaming import ingest, jobs
from tests.oracle import assert_same


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_running_totals_survive_restarts_and_compaction(spark):
    root = tempfile.mkdtemp(prefix="shelfrank-stream-")
    inbox, stage = f"{root}/inbox", f"{root}/stage"
    _write(stage, "transactions_20240301.data", "1|20240301T100000+0100|s1|p1|2\n1|20240301T100000+0100|s1|p1|2\n")
    _write(stage, "transactions_20240302.data", "1|20240302T100000+0100|s1|p1|5\n2|20240301T235900+0100|s2|p2|\n")
    _write(stage, "transactions_20240303.data", "1|20240303T100000+0100|s1|p1|-1\n")

    def run():
        jobs.start_store_day_totals(ingest.sales_stream(spark, inbox), f"{root}/deltas", f"{root}/ckpt").awaitTermination()
        ingest.ingest_sales(spark, inbox, f"{root}/landed", f"{root}/ckpt_landed")

    os.makedirs(inbox)
    shutil.copy(f"{stage}/transactions_20240301.data", inbox)
    run()
    shutil.copy(f"{stage}/transactions_20240302.data", inbox)
    run()
    assert jobs.compact_store_day_totals(spark, f"{root}/deltas") is not None
    shutil.copy(f"{stage}/transactions_20240303.data", inbox)
    run()
    run()
    got = sorted(tuple(r) for r in jobs.read_store_day_totals(spark, f"{root}/deltas").collect())
    assert [(g[0], str(g[1]), g[2], g[3]) for g in got] == [
        ("s1", "2024-03-01", 2, 4), ("s1", "2024-03-02", 1, 5), ("s1", "2024-03-03", 1, -1), ("s2", "2024-03-01", 1, None)]
    landed = ingest.landed_sales(spark, f"{root}/landed")
    assert landed.count() == 5
    assert sorted({r.src_file for r in landed.collect()}) == [
        "transactions_20240301.data", "transactions_20240302.data", "transactions_20240303.data"]


def test_consumed_files_leave_the_inbox_and_names_count_once(spark):
    root = tempfile.mkdtemp(prefix="shelfrank-inbox-")
    # Made-up files; the first one is delivered again after it was archived.
    first = ("transactions_20240301.data", "1|20240301T100000+0100|s1|p1|2\n")
    for files in ([first], [first, ("transactions_20240302.data", "1|20240302T100000+0100|s1|p1|5\n")], []):
        for name, text in files:
            _write(f"{root}/inbox", name, text)
        ingest.ingest_sales(spark, f"{root}/inbox", f"{root}/landed", f"{root}/progress", f"{root}/archive")
        assert [n for n in os.listdir(f"{root}/inbox") if n.endswith(".data")] == []
    assert sorted(r.qty for r in ingest.landed_sales(spark, f"{root}/landed").collect()) == [2, 5]
    kept = [n for _, _, names in os.walk(f"{root}/archive") for n in names if n.endswith(".data")]
    assert sorted(kept) == ["transactions_20240301.data", "transactions_20240301.data", "transactions_20240302.data"]


@pytest.mark.parametrize(
    "query, sql",
    [
        (streams.stream_store_day_totals, streams_sql.STREAM_STORE_DAY_TOTALS),
        (streams.stream_hourly_sales, streams_sql.STREAM_HOURLY_SALES),
        (streams.stream_priced_totals, streams_sql.STREAM_PRICED_TOTALS),
        (streams.stream_arrival_counts, streams_sql.STREAM_ARRIVAL_COUNTS),
    ],
)
def test_table_streams_match_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


def test_table_stream_goes_on_where_it_stopped(spark, sf_tiny, tmp_path):
    once = sorted(map(tuple, streams.stream_arrival_counts(spark, sf_tiny, str(tmp_path)).collect()))
    again = sorted(map(tuple, streams.stream_arrival_counts(spark, sf_tiny, str(tmp_path)).collect()))
    assert once and once == again


def test_compaction_keeps_every_running_total(spark, sf_tiny, tmp_path):
    jobs_of = [
        (streams.stream_hourly_sales, {"sales": jobs.compact_hourly_sales}),
        (streams.stream_priced_totals, {"sales": jobs.compact_sales_totals, "prices": jobs.compact_price_listings}),
        (streams.stream_arrival_counts, {"arrivals": jobs.compact_arrival_counts}),
    ]
    for query, folds in jobs_of:
        state = str(tmp_path / query.__name__)
        before = sorted(map(tuple, query(spark, sf_tiny, state).collect()))
        for part, fold in folds.items():
            # A second batch with the same rows: folded totals double, folded prices stay.
            shutil.copytree(f"{state}/{part}/batch=0", f"{state}/{part}/batch=1")
            assert fold(spark, f"{state}/{part}") == 1
            assert fold(spark, f"{state}/{part}") == 1
        after = sorted(map(tuple, query(spark, sf_tiny, state).collect()))
        assert [r[-1] for r in after] == [None if r[-1] is None else 2 * r[-1] for r in before]
