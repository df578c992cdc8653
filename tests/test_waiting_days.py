"""Several days of waiting files, worked through in order and archived; the files are made up for the tests."""

import pytest

from shelfrank.operators.batches import EmptyBatch, WrongDayBatch
from shelfrank.plans import runs
from shelfrank.plans.runs import run_waiting_days
from shelfrank.sinks import filesystem as fsys


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    for day, line_day, qty in ((21, 21, 1), (22, 20, 50), (23, 23, 2), (24, 24, 4)):
        # The 22nd holds a line of another day, so its batch fails.
        line = f"{day}|202403{line_day}T101010+0100|north|tea|{qty}\n"
        (folder / f"transactions_202403{day}.data").write_text(line)
        (folder / f"transactions_202403{day}_b.data").write_text(line)
        (folder / f"reference_prod-north_202403{day}.data").write_text("tea|2.50\n")
    return folder


def _waiting(inbox):
    return sorted(p.name for p in inbox.iterdir() if p.suffix == ".data")


def _qty(rows):
    return {r["report"]: r["qty"] for r in rows.collect() if r["report"].endswith("_qty")}


EXPECTED = {"daily_store_qty": 8, "daily_global_qty": 8, "period_store_qty": 14, "period_global_qty": 14}
FAILED = ["reference_prod-north_20240322.data", "transactions_20240322.data", "transactions_20240322_b.data"]


def test_days_build_on_each_other_and_a_failed_day_keeps_its_files(spark, inbox, tmp_path):
    rows = run_waiting_days(spark, [str(inbox)], str(tmp_path / "archive"), warehouse=str(tmp_path / "warehouse"))
    assert _qty(rows) == EXPECTED
    assert _waiting(inbox) == FAILED
    assert len(list((tmp_path / "archive").glob("day=*/moved=*/*/*.data"))) == 9


def test_waiting_files_are_read_once_for_all_days(spark, inbox, tmp_path, monkeypatch):
    passes, build = [], runs.build_facts
    monkeypatch.setattr(runs, "build_facts", lambda sales, prices, days: passes.append([d.day for d in days]) or build(sales, prices, days))
    assert _qty(run_waiting_days(spark, [str(inbox)], str(tmp_path / "archive"))) == EXPECTED
    assert passes == [[21, 23, 24]]


def test_error_of_the_last_day_comes_after_the_others(spark, inbox, tmp_path):
    warehouse = tmp_path / "warehouse"
    with pytest.raises(WrongDayBatch):
        run_waiting_days(spark, [str(inbox)], str(tmp_path / "archive"), "2024-03-22", warehouse=str(warehouse))
    assert [p.name for p in (warehouse / "facts").glob("day=*")] == ["day=2024-03-21"]
    with pytest.raises(EmptyBatch):
        run_waiting_days(spark, [str(inbox)], str(tmp_path / "archive"), "2024-03-25", 10, 1, str(warehouse))


@pytest.mark.parametrize("stop_at", [1, 3])
def test_a_stop_while_archiving_loses_no_lines(spark, inbox, tmp_path, monkeypatch, stop_at):
    """A half-archived day must not run again with the rest of its files."""
    args = ([str(inbox)], str(tmp_path / "archive"), "2024-03-24", 100, 7, str(tmp_path / "warehouse"))
    whole, calls = fsys.move_into, []

    def cut_off(spark, paths, folder):
        calls.append(folder)
        if len(calls) == stop_at:
            whole(spark, list(paths)[:1], folder)
            raise OSError("stopped")
        whole(spark, paths, folder)

    monkeypatch.setattr(fsys, "move_into", cut_off)
    with pytest.raises(OSError, match="stopped"):
        run_waiting_days(spark, *args)
    monkeypatch.setattr(fsys, "move_into", whole)
    assert _qty(run_waiting_days(spark, *args)) == EXPECTED
    assert _waiting(inbox) == FAILED
