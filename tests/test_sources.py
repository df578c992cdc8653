"""Raw pipe-delimited files are read with fixed schemas and tagged with their file name.

The file contents below are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest

from shelfrank.functions import price_file_day
from shelfrank.operators.batches import require_valid_day
from shelfrank.operators.facts import build_facts
from shelfrank.sources import read_price_files, read_sales_files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture()
def inbox():
    folder = tempfile.mkdtemp(prefix="shelfrank-files-")
    _write(folder, "transactions_20240324.data", "1|20240324T101010+0100|s_1|007|2\n2|20240324T111010+0100|s_1|7|1")
    _write(folder, "transactions_20240324_b.data", "1|20240324T121010+0100|s_2 |7|-1\n")
    _write(folder, "reference_prod-s_1_20240324.data", "007|1.5\n7|2.949\n7|2")
    _write(folder, "reference_prod-s_2_20240324.data", "7|\n")
    return folder


def test_sales_files_keep_text_ids_and_file_names(spark, inbox):
    sales = read_sales_files(spark, os.path.join(inbox, "transactions_20240324*.data"))
    assert [f.name for f in sales.schema.fields] == ["tx_id", "sold_at", "store_id", "product_id", "qty", "src_file"]
    rows = sorted(tuple(r) for r in sales.collect())
    assert ("1", "20240324T101010+0100", "s_1", "007", 2, "transactions_20240324.data") in rows
    assert ("1", "20240324T121010+0100", "s_2 ", "7", -1, "transactions_20240324_b.data") in rows
    assert len(rows) == 3


def test_files_build_facts(spark, inbox):
    sales = read_sales_files(spark, os.path.join(inbox, "transactions_*.data"))
    prices = read_price_files(spark, os.path.join(inbox, "reference_prod-*.data"))
    require_valid_day(sales, "2024-03-24")
    facts = sorted((r.store_id, r.product_id, r.qty, str(r.turnover)) for r in build_facts(sales, prices, ["2024-03-24"]).collect())
    assert facts == [("s_1", "007", 2, "3.00"), ("s_1", "7", 1, "2.95")]


def test_bad_quantity_fails_the_read(spark, inbox):
    _write(inbox, "transactions_20240325.data", "1|20240325T101010+0100|s_1|7|oops\n")
    with pytest.raises(Exception):
        read_sales_files(spark, os.path.join(inbox, "transactions_20240325.data")).collect()


def test_generic_reader_and_single_file_writer(spark, inbox):
    from shelfrank.sinks.report_files import write_single_file
    from shelfrank.sources import read_delimited

    assert read_delimited(spark, os.path.join(inbox, "nothing_*.data")) is None
    prices = read_price_files(spark, os.path.join(inbox, "reference_prod-*.data"))
    target = os.path.join(inbox, "out", "prices.data")
    write_single_file(spark, prices.select("src_file", "product_id", "price"), target, ["src_file", "product_id"])
    with open(target, encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines[0] == "src_file|product_id|price"
    assert len(lines) == 5
    back = read_delimited(spark, target)
    assert back.count() == 4 and back.columns == ["src_file", "product_id", "price"]


def test_daily_run_from_files_archives_only_after_success(spark, tmp_path):
    from shelfrank.operators.batches import SeveralDaysBatch
    from shelfrank.plans.runs import run_waiting_files
    from shelfrank.sinks.tables import ReportFolders

    inbox, warehouse = tmp_path / "inbox", str(tmp_path / "warehouse")
    inbox.mkdir()
    waiting = lambda: sorted(n for n in os.listdir(inbox) if n.endswith(".data"))
    _write(inbox, "transactions_20240324.data", "1|20240324T101010+0100|north|tea|2\n2|20240323T101010+0100|north|tea|1\n")
    _write(inbox, "reference_prod-north_20240324.data", "tea|2.50\n")
    with pytest.raises(SeveralDaysBatch):
        run_waiting_files(spark, [str(inbox)], str(tmp_path / "archive"), warehouse=warehouse)
    assert len(waiting()) == 2 and not os.path.exists(warehouse)

    _write(inbox, "transactions_20240324.data", "1|20240324T101010+0100|north|tea|2\n")
    _write(inbox, "transactions_20240324_b.data", "")
    moved = run_waiting_files(spark, [str(inbox)], str(tmp_path / "archive"), warehouse=warehouse)
    assert sorted(map(tuple, moved.collect())) == [
        ("reference_prod-north_20240324.data", "referential"),
        ("transactions_20240324.data", "transaction"),
        ("transactions_20240324_b.data", "transaction"),
    ]
    assert waiting() == []
    folders = ReportFolders(spark, warehouse)
    rows = folders.read("daily", ["2024-03-24"], 100).unionByName(folders.read("period", ["2024-03-24"], 100, 7)).collect()
    assert len({r.report for r in rows}) == 8
    assert {(r.product_id, r.qty) for r in rows if "qty" in r.report} == {("tea", 2)}
    assert {str(r.turnover) for r in rows if "turnover" in r.report} == {"5.00"}


def test_a_price_file_name_is_tested_once_for_its_day(spark):
    names = ["reference_prod-a_b_20240229.data", "reference_prod-a_20230229.data", "reference_prod-_20240229.data", "reference_prod-a_2024022x.data", None]
    found = spark.createDataFrame([(x,) for x in names], "src_file string").select(price_file_day("src_file").alias("day"))
    assert [r.day for r in found.collect()] == [dt.date(2024, 2, 29), None, None, None, None]
    assert str(price_file_day("src_file")).lower().count("startswith") == 1
