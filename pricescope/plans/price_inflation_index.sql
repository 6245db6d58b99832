-- Geometric mean price change of the same product in the same store between neighbouring snapshot dates.
WITH priced AS (
  SELECT p.upload_date, p.store_code, p.itemcode, sum(p.itemprice) AS total, count(*) AS n
  FROM price_snapshots p
  WHERE p.upload_date IS NOT NULL AND p.itemprice > 0 AND p.itemcode IS NOT NULL
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
  GROUP BY p.upload_date, p.store_code, p.itemcode
),
days AS (
  SELECT upload_date, lag(upload_date) OVER (ORDER BY upload_date) AS previous_date
  FROM (SELECT DISTINCT upload_date FROM priced)
),
moves AS (
  SELECT d.upload_date, (CAST(b.total AS DOUBLE) / b.n) / (CAST(a.total AS DOUBLE) / a.n) AS ratio
  FROM days d
  JOIN priced b ON b.upload_date = d.upload_date
  JOIN priced a ON a.upload_date = d.previous_date AND a.store_code = b.store_code AND a.itemcode = b.itemcode
  WHERE b.total * a.n <= 10 * a.total * b.n AND a.total * b.n <= 10 * b.total * a.n
),
changes AS (
  SELECT upload_date, count(*) AS matched_pairs, avg(ln(ratio)) AS mean_log FROM moves GROUP BY upload_date
)
SELECT d.upload_date, d.previous_date, coalesce(c.matched_pairs, 0) AS matched_pairs, (exp(c.mean_log) - 1) * 100 AS change_pct,
  100 * exp(sum(coalesce(c.mean_log, 0)) OVER (ORDER BY d.upload_date)) AS index_level
FROM days d LEFT JOIN changes c ON c.upload_date = d.upload_date
