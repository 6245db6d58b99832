-- Scores of the dates that rows received since the latest snapshot's first midnight belong to, and what older rows alone give.
WITH rows_in AS (
  SELECT p.upload_date, p.store_code, p.itemcode, p.itemprice,
    p.received_at >= CAST((SELECT max(upload_date) FROM price_snapshots) AS TIMESTAMP) AS is_new
  FROM price_snapshots p WHERE p.upload_date IS NOT NULL
),
touched AS (SELECT DISTINCT upload_date FROM rows_in WHERE is_new),
runs AS (
  SELECT 'current' AS run, * FROM rows_in UNION ALL SELECT 'previous', * FROM rows_in WHERE NOT is_new
),
elig AS (
  SELECT p.* FROM runs p
  WHERE p.upload_date IN (SELECT upload_date FROM touched) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
avgp AS (
  SELECT run, upload_date, itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price
  FROM elig
  WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
  GROUP BY run, upload_date, itemcode HAVING count(DISTINCT store_code) > 10
),
diffs AS (
  SELECT e.run, e.upload_date, e.store_code,
    avg((CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100) AS diff
  FROM elig e JOIN avgp a ON a.run = e.run AND a.upload_date = e.upload_date AND a.itemcode = e.itemcode
  GROUP BY e.run, e.upload_date, e.store_code
)
SELECT c.upload_date, c.store_code, p.diff AS previous_diff, c.diff AS current_diff
FROM diffs c LEFT JOIN diffs p ON p.run = 'previous' AND p.upload_date = c.upload_date AND p.store_code = c.store_code
WHERE c.run = 'current'
