"""Reference SQL for the report queries, runnable on DuckDB over the three tables.

Each constant states in plain SQL what the query of the same name returns at
its default parameters (the latest sales day 2024-03-24, N = 100, P = 7), so a
test can compare the Spark plan with an independent engine. ``FACTS_SQL`` is
the shared prefix: the batch audit, the resolved prices and the priced facts
of every valid day.
"""

from __future__ import annotations

FACTS_SQL = r"""
WITH sales AS (
  SELECT *,
    CASE WHEN regexp_matches(src_file, '^transactions_[0-9]{8}.*\.data$')
         THEN TRY_CAST(TRY_STRPTIME(substr(src_file, 14, 8), '%Y%m%d') AS DATE) END AS file_day,
    CASE WHEN regexp_matches(substr(sold_at, 1, 8), '^[0-9]{8}$')
         THEN TRY_CAST(TRY_STRPTIME(substr(sold_at, 1, 8), '%Y%m%d') AS DATE) END AS line_day
  FROM till_lines
), audit AS (
  SELECT file_day AS day, COUNT(*) AS lines, COUNT(*) FILTER (WHERE line_day IS NULL) AS bad_lines,
         COUNT(DISTINCT line_day) AS n_days, MAX(line_day) AS single_day
  FROM sales WHERE file_day IS NOT NULL GROUP BY file_day
), ok_days AS (
  SELECT day FROM audit WHERE lines > 0 AND bad_lines = 0 AND n_days = 1 AND single_day = day
), listings AS (
  SELECT regexp_extract(src_file, '^reference_prod-(.+)_([0-9]{8})\.data$', 1) AS store_id,
         TRY_CAST(TRY_STRPTIME(regexp_extract(src_file, '^reference_prod-(.+)_([0-9]{8})\.data$', 2), '%Y%m%d') AS DATE) AS day,
         product_id, TRY_CAST(price AS DECIMAL(12,2)) AS price
  FROM price_lines WHERE regexp_matches(src_file, '^reference_prod-(.+)_([0-9]{8})\.data$')
), prices AS (
  SELECT store_id, product_id, day, MAX(price) AS price
  FROM listings WHERE product_id IS NOT NULL AND day IS NOT NULL GROUP BY store_id, product_id, day
), totals AS (
  SELECT store_id, product_id, file_day AS day, COUNT(tx_id) AS n_tx, CAST(SUM(qty) AS BIGINT) AS qty
  FROM sales
  WHERE file_day IN (SELECT day FROM ok_days) AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY store_id, product_id, file_day
), facts AS (
  SELECT t.store_id, t.product_id, t.day, t.n_tx, t.qty, CAST(p.price * t.qty AS DECIMAL(38,2)) AS turnover
  FROM totals t JOIN prices p ON t.store_id = p.store_id AND t.product_id = p.product_id AND t.day = p.day
)"""

_D = "DATE '2024-03-24'"
_WINDOW = "day BETWEEN DATE '2024-03-18' AND DATE '2024-03-24'"
_N = 100


def _ranked(source: str, keys: str, m: str) -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    return (
        f"SELECT * FROM (SELECT *, ROW_NUMBER() OVER ({part}ORDER BY {m} DESC NULLS LAST, product_id) AS rank "
        f"FROM {source}) WHERE rank <= {_N}"
    )


def _lists(m: str) -> str:
    return (
        f", ds AS ({_ranked('facts', 'store_id, day', m)})"
        f", dg AS ({_ranked(f'(SELECT product_id, day, SUM({m}) AS {m} FROM ds GROUP BY product_id, day)', 'day', m)})"
        f", roster AS (SELECT DISTINCT store_id FROM listings WHERE day = {_D})"
    )


def _daily_store(m: str) -> str:
    return FACTS_SQL + _lists(m) + f" SELECT store_id, product_id, day, n_tx, qty, turnover, rank FROM ds WHERE day = {_D}"


def _daily_global(m: str, exact: bool) -> str:
    src = "facts" if exact else "ds"
    inner = f"(SELECT product_id, day, SUM({m}) AS {m} FROM {src} WHERE day = {_D} GROUP BY product_id, day)"
    return FACTS_SQL + _lists(m) + f" SELECT product_id, day, {m}, rank FROM ({_ranked(inner, 'day', m)})"


def _period_store(m: str, exact: bool) -> str:
    src = "facts" if exact else "ds"
    inner = (
        f"(SELECT store_id, product_id, SUM({m}) AS {m} FROM {src} WHERE {_WINDOW} "
        f"AND store_id IN (SELECT store_id FROM roster) GROUP BY store_id, product_id)"
    )
    return FACTS_SQL + _lists(m) + f" SELECT store_id, product_id, {m}, rank FROM ({_ranked(inner, 'store_id', m)})"


def _period_global(m: str, exact: bool) -> str:
    src = "facts" if exact else "dg"
    inner = f"(SELECT product_id, SUM({m}) AS {m} FROM {src} WHERE {_WINDOW} GROUP BY product_id)"
    return FACTS_SQL + _lists(m) + f" SELECT product_id, {m}, rank FROM ({_ranked(inner, '', m)})"


DAILY_STORE_TOP_QTY = _daily_store("qty")
DAILY_STORE_TOP_TURNOVER = _daily_store("turnover")
DAILY_GLOBAL_TOP_QTY = _daily_global("qty", exact=False)
DAILY_GLOBAL_TOP_TURNOVER = _daily_global("turnover", exact=False)
PERIOD_STORE_TOP_QTY = _period_store("qty", exact=False)
PERIOD_STORE_TOP_TURNOVER = _period_store("turnover", exact=False)
PERIOD_GLOBAL_TOP_QTY = _period_global("qty", exact=False)
PERIOD_GLOBAL_TOP_TURNOVER = _period_global("turnover", exact=False)
EXACT_DAILY_GLOBAL_TOP_QTY = _daily_global("qty", exact=True)
EXACT_DAILY_GLOBAL_TOP_TURNOVER = _daily_global("turnover", exact=True)
EXACT_PERIOD_STORE_TOP_QTY = _period_store("qty", exact=True)
EXACT_PERIOD_STORE_TOP_TURNOVER = _period_store("turnover", exact=True)
EXACT_PERIOD_GLOBAL_TOP_QTY = _period_global("qty", exact=True)
EXACT_PERIOD_GLOBAL_TOP_TURNOVER = _period_global("turnover", exact=True)

PRODUCT_STORE_COVERAGE = (
    FACTS_SQL + _lists("qty") + f" SELECT product_id, COUNT(*) AS stores, MIN(rank) AS best_rank FROM ds WHERE day = {_D} GROUP BY product_id"
)

VALIDATE_SALES_BATCHES = FACTS_SQL + r"""
, named AS (
  SELECT day FROM audit
  UNION
  SELECT TRY_CAST(TRY_STRPTIME(substr(file_name, 14, 8), '%Y%m%d') AS DATE) FROM inbox_files
  WHERE regexp_matches(file_name, '^transactions_[0-9]{8}.*\.data$')
)
SELECT n.day, COALESCE(a.lines, 0) AS lines, COALESCE(a.bad_lines, 0) AS bad_lines, COALESCE(a.n_days, 0) AS n_days,
  CASE WHEN COALESCE(a.lines, 0) = 0 THEN 'empty'
       WHEN a.bad_lines > 0 THEN 'unreadable'
       WHEN a.n_days > 1 THEN 'several_days'
       WHEN a.single_day <> n.day THEN 'wrong_day'
       ELSE 'ok' END AS verdict
FROM named n LEFT JOIN audit a ON a.day = n.day WHERE n.day IS NOT NULL
"""

BUILD_DAILY_FACTS = FACTS_SQL + f" SELECT * FROM facts WHERE day = {_D}"
BACKFILL_DAILY_FACTS = FACTS_SQL + " SELECT * FROM facts"
TRAILING_HISTORY = FACTS_SQL + f" SELECT * FROM facts WHERE {_WINDOW}"
RESOLVE_PRICES = FACTS_SQL + " SELECT store_id, product_id, day, price FROM prices"
STORE_ROSTER = FACTS_SQL + f" SELECT DISTINCT store_id FROM listings WHERE day = {_D}"
READ_PRICE_FILES = FACTS_SQL + f" SELECT store_id, day, product_id, price FROM listings WHERE day = {_D}"
READ_SALES_BATCH = FACTS_SQL + (
    " SELECT tx_id, sold_at, store_id, product_id, qty, src_file, line_day FROM sales"
    " WHERE starts_with(src_file, 'transactions_20240324') AND suffix(src_file, '.data')"
)


def _all_lists(ends: str) -> str:
    """CTEs of every list for both measures; ``ends`` is a CTE body listing the end days."""
    parts = [f", ends AS ({ends})", ", file_stores AS (SELECT DISTINCT store_id, day FROM listings WHERE day IS NOT NULL)"]
    for m, t in (("qty", "q"), ("turnover", "t")):
        parts.append(f", ds_{t} AS ({_ranked('facts', 'store_id, day', m)})")
        parts.append(
            f", dg_{t} AS ({_ranked(f'(SELECT product_id, day, SUM({m}) AS {m} FROM ds_{t} GROUP BY product_id, day)', 'day', m)})"
        )
        store_sums = (
            f"(SELECT e.day AS end_day, s.store_id, s.product_id, SUM(s.{m}) AS {m} FROM ds_{t} s "
            f"JOIN ends e ON s.day BETWEEN e.day - 6 AND e.day "
            f"JOIN file_stores f ON f.store_id = s.store_id AND f.day = e.day "
            f"GROUP BY e.day, s.store_id, s.product_id)"
        )
        parts.append(f", ps_{t} AS ({_ranked(store_sums, 'end_day, store_id', m)})")
        global_sums = (
            f"(SELECT e.day AS end_day, g.product_id, SUM(g.{m}) AS {m} FROM dg_{t} g "
            f"JOIN ends e ON g.day BETWEEN e.day - 6 AND e.day GROUP BY e.day, g.product_id)"
        )
        parts.append(f", pg_{t} AS ({_ranked(global_sums, 'end_day', m)})")
    return "".join(parts)


def _long(day_of: dict, kinds=("daily", "period"), store: str | None = None) -> str:
    """The long report form (report, store_id, rank, product_id, qty, turnover) for the end days."""
    sel = []
    where_store = f" AND store_id = '{store}'" if store else ""
    if "daily" in kinds:
        for t, m in (("q", "qty"), ("t", "turnover")):
            sel.append(f"SELECT {day_of['ds']}'daily_store_{m}' AS report, store_id, rank, product_id, qty, turnover "
                       f"FROM ds_{t} WHERE day IN (SELECT day FROM ends){where_store}")
            if not store:
                q = "qty" if m == "qty" else "CAST(NULL AS BIGINT)"
                tv = "turnover" if m == "turnover" else "CAST(NULL AS DECIMAL(38,2))"
                sel.append(f"SELECT {day_of['ds']}'daily_global_{m}' AS report, CAST(NULL AS VARCHAR) AS store_id, rank, "
                           f"product_id, {q} AS qty, {tv} AS turnover "
                           f"FROM dg_{t} WHERE day IN (SELECT day FROM ends)")
    if "period" in kinds:
        for t, m in (("q", "qty"), ("t", "turnover")):
            q = "qty" if m == "qty" else "CAST(NULL AS BIGINT)"
            tv = "turnover" if m == "turnover" else "CAST(NULL AS DECIMAL(38,2))"
            sel.append(f"SELECT {day_of['p']}'period_store_{m}' AS report, store_id, rank, product_id, {q} AS qty, "
                       f"{tv} AS turnover FROM ps_{t}"
                       + (f" WHERE store_id = '{store}'" if store else ""))
            if not store:
                sel.append(f"SELECT {day_of['p']}'period_global_{m}' AS report, CAST(NULL AS VARCHAR) AS store_id, rank, "
                           f"product_id, {q} AS qty, {tv} AS turnover FROM pg_{t}")
    return " UNION ALL ".join(sel)


_ONE_DAY = {"ds": "", "p": ""}
_TAGGED = {"ds": "day, ", "p": "end_day AS day, "}
_D_ONLY = f"SELECT {_D} AS day"

RUN_DAY = FACTS_SQL + _all_lists(_D_ONLY) + " " + _long(_ONE_DAY)
PUBLISH_DAILY_REPORTS = FACTS_SQL + _all_lists(_D_ONLY) + " " + _long(_ONE_DAY, ("daily",))
PUBLISH_PERIOD_REPORTS = FACTS_SQL + _all_lists(_D_ONLY) + " " + _long(_ONE_DAY, ("period",))
SINGLE_STORE_REPORTS = FACTS_SQL + _all_lists(_D_ONLY) + " " + _long(_ONE_DAY, store="hyp_central_01")
BACKFILL_DAILY_REPORTS = FACTS_SQL + _all_lists("SELECT day FROM ok_days") + " " + _long(_TAGGED, ("daily",))
REPLAY_DAYS = FACTS_SQL + _all_lists("SELECT day FROM ok_days") + " " + _long(_TAGGED)
ROLLING_PERIOD_STORE_TOP_QTY = FACTS_SQL + _all_lists("SELECT day FROM ok_days") + (
    " SELECT end_day, store_id, product_id, qty, rank FROM ps_q")
ROLLING_PERIOD_STORE_TOP_TURNOVER = FACTS_SQL + _all_lists("SELECT day FROM ok_days") + (
    " SELECT end_day, store_id, product_id, turnover, rank FROM ps_t")
ROLLING_PERIOD_GLOBAL_TOP_QTY = FACTS_SQL + _all_lists("SELECT day FROM ok_days") + (
    " SELECT end_day, product_id, qty, rank FROM pg_q")
ROLLING_PERIOD_GLOBAL_TOP_TURNOVER = FACTS_SQL + _all_lists("SELECT day FROM ok_days") + (
    " SELECT end_day, product_id, turnover, rank FROM pg_t")

_TWO_WEEKS = (
    "(SELECT e.day AS end_day, f.store_id, f.product_id, SUM(f.turnover) AS turnover FROM facts f "
    "JOIN ok_days e ON f.day BETWEEN e.day - 13 AND e.day "
    "JOIN (SELECT DISTINCT store_id, day FROM listings WHERE day IS NOT NULL) l ON l.store_id = f.store_id AND l.day = e.day "
    "GROUP BY e.day, f.store_id, f.product_id)"
)
LONG_WINDOW_LEADERS = FACTS_SQL + (
    f" SELECT end_day, store_id, product_id, turnover, rank FROM ({_ranked(_TWO_WEEKS, 'end_day, store_id', 'turnover')})")

WEEK_OVER_WEEK = FACTS_SQL + f"""
, pairs AS (SELECT DISTINCT day FROM facts WHERE {_WINDOW} AND day - 7 IN (SELECT day FROM facts))
, sides AS (
  SELECT store_id, product_id, qty, NULL AS prev_qty, turnover, NULL AS prev_turnover FROM facts WHERE day IN (SELECT day FROM pairs)
  UNION ALL
  SELECT store_id, product_id, NULL, qty, NULL, turnover FROM facts WHERE day + 7 IN (SELECT day FROM pairs))
SELECT store_id, product_id, SUM(qty) AS qty, SUM(prev_qty) AS prev_qty, SUM(turnover) AS turnover,
       SUM(prev_turnover) AS prev_turnover,
       COALESCE(SUM(turnover), 0) - COALESCE(SUM(prev_turnover), 0) AS turnover_change
FROM sides GROUP BY store_id, product_id"""

_LISTS_D = FACTS_SQL + _all_lists(_D_ONLY)

TOP_LIST_CHANGES = _LISTS_D + f"""
, prev AS (SELECT MAX(day) AS day FROM ok_days WHERE day < {_D})
, now_list AS (SELECT store_id, product_id FROM ds_q WHERE day = {_D})
, before_list AS (SELECT store_id, product_id FROM ds_q WHERE day = (SELECT day FROM prev))
SELECT COALESCE(n.store_id, b.store_id) AS store_id, COALESCE(n.product_id, b.product_id) AS product_id,
       CASE WHEN b.product_id IS NULL THEN 'entered' ELSE 'left' END AS change
FROM now_list n FULL OUTER JOIN before_list b ON n.store_id = b.store_id AND n.product_id = b.product_id
WHERE n.product_id IS NULL OR b.product_id IS NULL"""


def _gap(report: str, cut: str, exact: str, per_store: bool) -> str:
    store = "store_id" if per_store else "CAST(NULL AS VARCHAR)"
    on = "c.store_id IS NOT DISTINCT FROM e.store_id AND c.product_id = e.product_id"
    return (
        f"SELECT '{report}' AS report, COALESCE(c.store_id, e.store_id) AS store_id, "
        f"COUNT(*) FILTER (WHERE c.product_id IS NOT NULL AND e.product_id IS NOT NULL) AS overlap, "
        f"COUNT(*) FILTER (WHERE c.product_id IS NULL) AS missing "
        f"FROM (SELECT {store} AS store_id, product_id FROM {cut}) c "
        f"FULL OUTER JOIN (SELECT {store} AS store_id, product_id FROM {exact}) e ON {on} "
        f"GROUP BY COALESCE(c.store_id, e.store_id)"
    )


def _exact_parts() -> str:
    out = []
    for m, t in (("qty", "q"), ("turnover", "t")):
        out.append(f", xg_{t} AS ({_ranked(f'(SELECT product_id, SUM({m}) AS {m} FROM facts WHERE day = {_D} GROUP BY product_id)', '', m)})")
        out.append(", roster AS (SELECT DISTINCT store_id FROM listings WHERE day = " + _D + ")" if t == "q" else "")
        out.append(f", xs_{t} AS ({_ranked(f'(SELECT store_id, product_id, SUM({m}) AS {m} FROM facts WHERE {_WINDOW} AND store_id IN (SELECT store_id FROM roster) GROUP BY store_id, product_id)', 'store_id', m)})")
        out.append(f", xp_{t} AS ({_ranked(f'(SELECT product_id, SUM({m}) AS {m} FROM facts WHERE {_WINDOW} GROUP BY product_id)', '', m)})")
    return "".join(out)


CASCADE_GAP = _LISTS_D + _exact_parts() + " " + " UNION ALL ".join(
    part
    for m, t in (("qty", "q"), ("turnover", "t"))
    for part in (
        _gap(f"daily_global_{m}", f"dg_{t} WHERE day = {_D}", f"xg_{t}", False),
        _gap(f"period_store_{m}", f"ps_{t}", f"xs_{t}", True),
        _gap(f"period_global_{m}", f"pg_{t}", f"xp_{t}", False),
    )
)


def _export_store(path: str, lists: str, day_col: str) -> str:
    return (
        f"SELECT '{path.split('{store}')[0]}' || r.store_id || '{path.split('{store}')[1]}' AS path, "
        f"COUNT(x.rank) AS n_rows FROM (SELECT DISTINCT store_id FROM listings WHERE day = {_D}) r "
        f"LEFT JOIN {lists} x ON x.store_id = r.store_id AND x.{day_col} = {_D} GROUP BY r.store_id"
    )


EXPORT_REPORT_FILES = _LISTS_D + " " + " UNION ALL ".join([
    _export_store("store/top_n_sales/daily/top_100_ventes_{store}_20240324.data", "ds_q", "day"),
    _export_store("store/top_n_turnover/daily/top_100_ca_{store}_20240324.data", "ds_t", "day"),
    f"SELECT 'global/top_n_sales/daily/top_100_ventes_GLOBAL_20240324.data', COUNT(*) FROM dg_q WHERE day = {_D}",
    f"SELECT 'global/top_n_turnover/daily/top_100_ca_GLOBAL_20240324.data', COUNT(*) FROM dg_t WHERE day = {_D}",
    _export_store("store/top_n_sales/period/top_100_ventes_{store}_20240324-J7.data", "ps_q", "end_day"),
    _export_store("store/top_n_turnover/period/top_100_ca_{store}_20240324-J7.data", "ps_t", "end_day"),
    "SELECT 'global/top_n_sales/period/top_100_ventes_GLOBAL_20240324-J7.data', COUNT(*) FROM pg_q",
    "SELECT 'global/top_n_turnover/period/top_100_ca_GLOBAL_20240324-J7.data', COUNT(*) FROM pg_t",
])
