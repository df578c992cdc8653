"""Reference SQL for the audit and totals queries, runnable on DuckDB over the three tables.

Each constant states what the query of the same name in ``shelfrank.plans.audits``
returns, at its default parameters, on top of the shared ``FACTS_SQL`` prefix.
"""

from __future__ import annotations

from shelfrank.plans.reports_sql import FACTS_SQL

_PRICE_NAME = r"'^reference_prod-(.+)_([0-9]{8})\.data$'"
_FILES = ", files AS (SELECT DISTINCT store_id, day FROM listings WHERE day IS NOT NULL)"

STORE_DAY_TOTALS = FACTS_SQL + """
SELECT store_id, day, COUNT(*) AS products, CAST(SUM(n_tx) AS BIGINT) AS n_tx, CAST(SUM(qty) AS BIGINT) AS qty,
       SUM(turnover) AS turnover
FROM facts GROUP BY store_id, day"""

CHAIN_DAY_TOTALS = FACTS_SQL + """
SELECT day, COUNT(DISTINCT store_id) AS stores, COUNT(DISTINCT product_id) AS products,
       CAST(SUM(n_tx) AS BIGINT) AS n_tx, CAST(SUM(qty) AS BIGINT) AS qty, SUM(turnover) AS turnover
FROM facts GROUP BY day"""

PRODUCT_PERIOD_TOTALS = FACTS_SQL + """
SELECT product_id, COUNT(DISTINCT store_id) AS stores, COUNT(DISTINCT day) AS days,
       CAST(SUM(qty) AS BIGINT) AS qty, SUM(turnover) AS turnover
FROM facts WHERE day BETWEEN DATE '2024-03-18' AND DATE '2024-03-24' GROUP BY product_id"""

RECEIPTS_PER_STORE_DAY = FACTS_SQL + """
SELECT store_id, line_day AS day, COUNT(*) AS lines, COUNT(DISTINCT tx_id) AS receipts
FROM sales WHERE store_id IS NOT NULL AND line_day IS NOT NULL GROUP BY store_id, line_day"""

NON_POSITIVE_LINES = FACTS_SQL + """
SELECT * FROM (
  SELECT store_id, line_day AS day,
         COUNT(*) FILTER (WHERE qty = 0) AS zero_lines,
         COUNT(*) FILTER (WHERE qty < 0) AS return_lines,
         CAST(COALESCE(SUM(-qty) FILTER (WHERE qty < 0), 0) AS BIGINT) AS returned_units,
         COUNT(*) FILTER (WHERE qty IS NULL) AS null_qty_lines
  FROM sales WHERE line_day IS NOT NULL GROUP BY store_id, line_day)
WHERE zero_lines + return_lines + null_qty_lines > 0"""

OFFSET_DAY_SHIFT_AUDIT = FACTS_SQL + r"""
, timed AS (
  SELECT store_id, line_day AS day, TRY_STRPTIME(substr(sold_at, 1, 15), '%Y%m%dT%H%M%S') AS local_time,
         (CASE WHEN substr(sold_at, 16, 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(substr(sold_at, 17, 2) AS INT) * 60 + CAST(substr(sold_at, 19, 2) AS INT)) AS offset_minutes
  FROM sales WHERE regexp_matches(sold_at, '^[0-9]{8}T[0-9]{6}[+-][0-9]{4}$'))
SELECT store_id, day, COUNT(*) AS lines FROM timed
WHERE local_time IS NOT NULL AND day IS NOT NULL
  AND CAST(local_time - offset_minutes * INTERVAL 1 MINUTE AS DATE) <> CAST(local_time AS DATE)
GROUP BY store_id, day"""

LATE_LINES = FACTS_SQL + """
SELECT src_file, file_day, line_day, COUNT(*) AS lines FROM sales
WHERE line_day IS NOT NULL AND line_day <> file_day GROUP BY src_file, file_day, line_day"""

DUPLICATE_LINES = """
SELECT tx_id, sold_at, store_id, product_id, qty, src_file, COUNT(*) AS copies
FROM till_lines GROUP BY tx_id, sold_at, store_id, product_id, qty, src_file HAVING COUNT(*) > 1"""

QUARANTINE_UNREADABLE_LINES = FACTS_SQL + """
SELECT tx_id, sold_at, store_id, product_id, qty, src_file,
       CASE WHEN store_id IS NULL THEN 'no_store' WHEN product_id IS NULL THEN 'no_product' ELSE 'no_day' END AS reason
FROM sales WHERE store_id IS NULL OR product_id IS NULL OR line_day IS NULL"""

PRICE_CHANGE_LOG = FACTS_SQL + """
, changes AS (
  SELECT *, LAG(price) OVER (PARTITION BY store_id, product_id ORDER BY day) AS old_price
  FROM prices WHERE price IS NOT NULL)
SELECT store_id, product_id, day, old_price, price AS new_price FROM changes
WHERE old_price IS NOT NULL AND old_price <> price"""

PRICE_DISPERSION = FACTS_SQL + """
SELECT product_id, day, COUNT(*) AS stores, MIN(price) AS low, MAX(price) AS high
FROM prices WHERE price IS NOT NULL GROUP BY product_id, day"""

ASSORTMENT_SIZE = FACTS_SQL + _FILES + """
SELECT f.store_id, f.day, COUNT(p.product_id) AS listed, COUNT(p.price) AS priced
FROM files f LEFT JOIN prices p ON p.store_id = f.store_id AND p.day = f.day GROUP BY f.store_id, f.day"""

PRICE_CONFLICTS = FACTS_SQL + """
SELECT store_id, day, product_id, COUNT(*) AS lines, MIN(price) AS low, MAX(price) AS high
FROM listings WHERE product_id IS NOT NULL AND price IS NOT NULL AND day IS NOT NULL
GROUP BY store_id, day, product_id HAVING MIN(price) < MAX(price)"""

PRICE_TEXT_AUDIT = f"""
SELECT src_file,
       COALESCE(bool_or(regexp_matches(src_file, {_PRICE_NAME})
         AND TRY_STRPTIME(regexp_extract(src_file, {_PRICE_NAME}, 2), '%Y%m%d') IS NOT NULL), false) AS name_ok,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE price IS NULL) AS empty_prices,
       COUNT(*) FILTER (WHERE regexp_matches(price, '\\.[0-9]{{3,}}')) AS extra_decimals,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS no_product
FROM price_lines GROUP BY src_file"""

UNPRICED_SALES = FACTS_SQL + """
SELECT s.store_id, s.file_day AS day, COUNT(*) AS lines, CAST(SUM(s.qty) AS BIGINT) AS qty,
       COUNT(DISTINCT s.product_id) AS products
FROM sales s
WHERE s.file_day IN (SELECT day FROM ok_days) AND s.store_id IS NOT NULL AND s.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.store_id = s.store_id AND p.product_id = s.product_id AND p.day = s.file_day)
GROUP BY s.store_id, s.file_day"""

STORES_MISSING_PRICES = FACTS_SQL + _FILES + """
SELECT s.store_id, s.file_day AS day, COUNT(*) AS lines FROM sales s
WHERE s.file_day IS NOT NULL AND s.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM files f WHERE f.store_id = s.store_id AND f.day = s.file_day)
GROUP BY s.store_id, s.file_day"""

IDLE_PRICED_STORES = FACTS_SQL + _FILES + """
SELECT f.store_id, f.day FROM files f
WHERE f.day BETWEEN (SELECT MIN(file_day) FROM sales) AND (SELECT MAX(file_day) FROM sales)
  AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.store_id = f.store_id AND s.file_day = f.day)"""

ID_VARIANT_AUDIT = FACTS_SQL + _FILES + r"""
, known AS (SELECT DISTINCT store_id FROM files),
counts AS (SELECT store_id, COUNT(*) AS lines FROM till_lines WHERE store_id IS NOT NULL GROUP BY store_id),
keyed AS (SELECT lower(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS k, MIN(store_id) AS matched_id
          FROM known GROUP BY 1)
SELECT c.store_id, k.matched_id, c.lines FROM counts c
JOIN keyed k ON lower(regexp_replace(c.store_id, '^\s+|\s+$', '', 'g')) = k.k
WHERE c.store_id NOT IN (SELECT store_id FROM known)"""

FILE_ARRIVAL_LAG = f"""
WITH named AS (
  SELECT *, COALESCE(
    CASE WHEN regexp_matches(file_name, '^transactions_[0-9]{{8}}.*\\.data$')
         THEN TRY_CAST(TRY_STRPTIME(substr(file_name, 14, 8), '%Y%m%d') AS DATE) END,
    CASE WHEN regexp_matches(file_name, {_PRICE_NAME})
         THEN TRY_CAST(TRY_STRPTIME(regexp_extract(file_name, {_PRICE_NAME}, 2), '%Y%m%d') AS DATE) END) AS file_day
  FROM inbox_files)
SELECT file_name, MIN(kind) AS kind, file_day, MIN(arrived_at) AS first_arrival,
       (epoch_us(MIN(arrived_at)) - epoch_us(CAST(file_day AS TIMESTAMP))) / 3.6e9 AS lag_hours,
       COUNT(*) AS deliveries
FROM named GROUP BY file_name, file_day"""

REDELIVERED_FILES = """
SELECT file_name, MIN(kind) AS kind, COUNT(*) AS deliveries, MIN(arrived_at) AS first_arrival,
       MAX(arrived_at) AS last_arrival
FROM inbox_files GROUP BY file_name HAVING COUNT(*) > 1"""
