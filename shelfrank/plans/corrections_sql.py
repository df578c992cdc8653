"""Reference SQL for the correcting jobs and the pairs on a receipt, runnable on DuckDB (see ``reports_sql``)."""

from shelfrank.plans.reports_sql import _TAGGED, FACTS_SQL, _all_lists, _long

NIGHTLY_CATCH_UP = FACTS_SQL + r"""
, arrivals AS (
  SELECT file_name, CAST(MIN(arrived_at) AS DATE) AS run_date, starts_with(file_name, 'transactions_') AS is_sales,
    TRY_CAST(TRY_STRPTIME(COALESCE(
      NULLIF(regexp_extract(file_name, '^transactions_([0-9]{8}).*\.data$', 1), ''),
      regexp_extract(file_name, '^reference_prod-(.+)_([0-9]{8})\.data$', 2)), '%Y%m%d') AS DATE) AS day
  FROM inbox_files GROUP BY file_name
), nights AS (
  SELECT DISTINCT a.run_date, a.day FROM arrivals a
  JOIN arrivals s ON s.day = a.day AND s.is_sales AND s.run_date <= a.run_date
), known AS (
  SELECT n.run_date AS night, a.* FROM nights n JOIN arrivals a ON a.day = n.day AND a.run_date <= n.run_date
), known_lines AS (
  SELECT k.night, k.day AS known_day, s.* FROM known k LEFT JOIN sales s ON s.src_file = k.file_name WHERE k.is_sales
), judged AS (
  SELECT night, known_day AS day,
    CASE WHEN COUNT(src_file) = 0 THEN 'empty'
         WHEN COUNT(src_file) > COUNT(line_day) THEN 'unreadable'
         WHEN COUNT(DISTINCT line_day) > 1 THEN 'several_days'
         WHEN MAX(line_day) <> known_day THEN 'wrong_day' ELSE 'ok' END AS verdict
  FROM known_lines GROUP BY night, known_day
), night_totals AS (
  SELECT night, known_day AS day, store_id, product_id, SUM(qty) AS qty
  FROM known_lines WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), night_prices AS (
  SELECT k.night, k.day, regexp_extract(p.src_file, '^reference_prod-(.+)_([0-9]{8})\.data$', 1) AS store_id,
         p.product_id, MAX(TRY_CAST(p.price AS DECIMAL(12,2))) AS price
  FROM known k JOIN price_lines p ON p.src_file = k.file_name WHERE NOT k.is_sales AND p.product_id IS NOT NULL GROUP BY ALL
), night_facts AS (
  SELECT t.night, t.day, t.qty, CAST(p.price * t.qty AS DECIMAL(38,2)) AS turnover
  FROM night_totals t JOIN night_prices p USING (night, day, store_id, product_id)
)
SELECT j.night AS run_date, j.day, j.verdict, COUNT(f.day) AS facts, CAST(SUM(f.qty) AS BIGINT) AS qty, SUM(f.turnover) AS turnover
FROM judged j LEFT JOIN night_facts f ON f.night = j.night AND f.day = j.day AND j.verdict = 'ok'
GROUP BY j.night, j.day, j.verdict
"""

REPAIR_FAILED_DAYS = (
    FACTS_SQL.replace(" facts AS (", " stored AS (")
    + r"""
, refiled AS (
  SELECT store_id, product_id, line_day AS day, COUNT(tx_id) AS n_tx, CAST(SUM(qty) AS BIGINT) AS qty FROM sales
  WHERE line_day IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id, line_day
), facts AS (
  SELECT t.store_id, t.product_id, t.day, t.n_tx, t.qty, CAST(p.price * t.qty AS DECIMAL(38,2)) AS turnover
  FROM refiled t JOIN prices p ON t.store_id = p.store_id AND t.product_id = p.product_id AND t.day = p.day
), changed AS (
  SELECT day FROM (SELECT * FROM facts EXCEPT ALL SELECT * FROM stored)
  UNION SELECT day FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM facts)
)"""
    + _all_lists("SELECT DISTINCT f.day FROM facts f JOIN changed c ON c.day BETWEEN f.day - 6 AND f.day")
    + " "
    + _long(_TAGGED)
)

BOUGHT_TOGETHER = r"""
WITH products AS (
  SELECT DISTINCT store_id, substr(sold_at, 1, 8) AS day, tx_id, product_id FROM till_lines
  WHERE store_id IS NOT NULL AND tx_id IS NOT NULL AND product_id IS NOT NULL
    AND regexp_matches(substr(sold_at, 1, 8), '^[0-9]{8}$') AND TRY_STRPTIME(substr(sold_at, 1, 8), '%Y%m%d') IS NOT NULL
), sold AS (
  SELECT store_id, product_id, COUNT(*) AS n FROM products GROUP BY ALL
), pairs AS (
  SELECT a.store_id, a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts
  FROM products a JOIN products b ON a.store_id = b.store_id AND a.day = b.day AND a.tx_id = b.tx_id AND a.product_id < b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY receipts DESC, product_a, product_b) AS rank FROM pairs
)
SELECT r.store_id, CAST(r.rank AS INTEGER) AS rank, r.product_a, r.product_b, r.receipts, a.n AS receipts_a, b.n AS receipts_b
FROM ranked r JOIN sold a ON a.store_id = r.store_id AND a.product_id = r.product_a
JOIN sold b ON b.store_id = r.store_id AND b.product_id = r.product_b WHERE r.rank <= 100
"""
