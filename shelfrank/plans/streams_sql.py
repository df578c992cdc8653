"""Reference SQL (DuckDB, over the input tables) for the running totals of the table streams."""

from shelfrank.plans.reports_sql import FACTS_SQL

STREAM_STORE_DAY_TOTALS = FACTS_SQL + """
SELECT store_id, line_day AS day, COUNT(*) AS lines, CAST(SUM(qty) AS BIGINT) AS qty
FROM sales WHERE store_id IS NOT NULL AND line_day IS NOT NULL GROUP BY store_id, line_day"""

STREAM_HOURLY_SALES = """
WITH timed AS (
  SELECT store_id, qty, TRY_STRPTIME(substr(sold_at, 1, 15), '%Y%m%dT%H%M%S') AS t
  FROM till_lines WHERE store_id IS NOT NULL AND regexp_matches(sold_at, '^[0-9]{8}T[0-9]{6}'))
SELECT store_id, date_trunc('hour', t) AS window_start, COUNT(*) AS lines, CAST(SUM(qty) AS BIGINT) AS qty
FROM timed WHERE t IS NOT NULL GROUP BY store_id, date_trunc('hour', t)"""

STREAM_PRICED_TOTALS = FACTS_SQL + """
, sold AS (
  SELECT store_id, product_id, line_day AS day, COUNT(tx_id) AS n_tx, CAST(SUM(qty) AS BIGINT) AS qty
  FROM sales WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND line_day IS NOT NULL
  GROUP BY store_id, product_id, line_day)
SELECT s.store_id, s.product_id, s.day, s.n_tx, s.qty, CAST(p.price * s.qty AS DECIMAL(38,2)) AS turnover
FROM sold s JOIN prices p ON s.store_id = p.store_id AND s.product_id = p.product_id AND s.day = p.day"""

STREAM_ARRIVAL_COUNTS = """
SELECT kind, date_trunc('hour', arrived_at) AS window_start, COUNT(*) AS arrivals
FROM inbox_files GROUP BY kind, date_trunc('hour', arrived_at)"""
