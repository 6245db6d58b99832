-- Stores by their map band now and under the cuts -10, -5, 5 and 10.
WITH elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice
  FROM price_snapshots p
  WHERE p.upload_date = (SELECT max(upload_date) FROM price_snapshots) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
avgp AS (
  SELECT itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price
  FROM elig
  WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
  GROUP BY itemcode HAVING count(DISTINCT store_code) > 10
),
idx AS (
  SELECT e.store_code, avg((CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100) AS average_price_diff
  FROM elig e JOIN avgp a ON e.itemcode = a.itemcode
  GROUP BY e.store_code
)
SELECT
  CASE WHEN average_price_diff <= -8 THEN 'dark_green' WHEN average_price_diff <= -3 THEN 'light_green'
    WHEN average_price_diff <= 3 THEN 'yellow' WHEN average_price_diff <= 8 THEN 'orange' ELSE 'red' END AS current_band,
  CASE WHEN average_price_diff <= -10 THEN 'dark_green' WHEN average_price_diff <= -5 THEN 'light_green'
    WHEN average_price_diff <= 5 THEN 'yellow' WHEN average_price_diff <= 10 THEN 'orange' ELSE 'red' END AS new_band,
  count(*) AS store_count
FROM idx GROUP BY 1, 2
