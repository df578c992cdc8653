"""Repeated sales lines are found without grouping every line whole. All rows are made up."""

from shelfrank.operators.audits import duplicate_lines
from shelfrank.schemas import SALES_LINE


def test_duplicate_lines_group_only_repeated_lines(spark):
    line = lambda product, qty: ("1", "20240301T100000+0100", "s", product, qty, "transactions_20240301.data")
    one, other = line("a", 1), line(None, None)
    sales = spark.createDataFrame([one, one, one, other, other, line("b", 1)], SALES_LINE)
    found = duplicate_lines(sales)
    assert {(r["product_id"], r["copies"]) for r in found.collect()} == {("a", 3), (None, 2)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
