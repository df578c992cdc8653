"""Price lines are dealt to tasks by their keys before they are grouped, so no task holds a whole file split."""

import re

import pytest

from shelfrank.operators import facts
from shelfrank.operators.facts import build_facts
from shelfrank.plans import audits, reports
from shelfrank.plans.inputs import load_inputs


def two_weeks_of_facts(spark, tables):
    inputs = load_inputs(spark, tables)
    return build_facts(inputs.sales, inputs.prices, [f"2024-03-{d}" for d in range(11, 25)])


GROUPED = [
    audits.price_conflicts,
    audits.resolve_prices_query,
    audits.approx_price_quantiles,
    reports.rolling_period_global_top_qty,
    reports.rolling_period_store_top_qty,
    two_weeks_of_facts,
]


@pytest.mark.parametrize("query", GROUPED)
def test_lines_are_dealt_before_grouping(spark, sf_tiny, query, capsys):
    query(spark, sf_tiny).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


GROWING = [
    reports.rolling_period_store_top_qty,
    reports.rolling_period_global_top_qty,
    two_weeks_of_facts,
    audits.approx_price_quantiles,
    audits.resolve_prices_query,
    audits.price_conflicts,
]


@pytest.mark.parametrize("query", GROWING)
def test_more_lines_get_more_tasks(spark, sf_tiny, query, capsys, monkeypatch):
    monkeypatch.setattr(facts, "LINES_PER_TASK", 100)
    query(spark, sf_tiny).explain()
    tasks = re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert tasks and min(map(int, tasks)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
