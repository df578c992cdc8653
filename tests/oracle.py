"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("till_lines", "price_lines", "inbox_files")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


# Enough digits for any decimal of the tables: amounts are compared exactly.
EXACT = decimal.Context(prec=60)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize(EXACT)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows, cols):
    return sorted((tuple(_norm(r[c] if hasattr(r, "asDict") else r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(df.collect(), cols)
    want = normalized(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def assert_same_or_rejected(run, tables_dir: str, sql: str) -> None:
    """Like ``assert_same``, but a rejected day (failed batch check, no valid
    history) is accepted exactly when the reference SQL finds no rows either."""
    from shelfrank.operators.batches import BatchRejected
    from shelfrank.plans.reports import NoHistory

    try:
        df = run()
    except (BatchRejected, NoHistory):
        _, expected = duckdb_rows(tables_dir, sql)
        assert expected == []
        return
    assert_same(df, tables_dir, sql)
