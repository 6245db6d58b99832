-- Every eligible row of a popular catalogued product on the latest snapshot
-- with its market average and percentage gap.
WITH snap AS (SELECT max(upload_date) AS d FROM price_snapshots),
elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice
  FROM price_snapshots p
  WHERE p.upload_date = (SELECT d FROM snap) AND p.itemprice > 0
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
)
SELECT e.store_code, e.itemcode, CAST(e.itemprice AS DOUBLE) AS itemprice, a.average_price,
  (CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100 AS price_diff_percent
FROM elig e JOIN avgp a ON e.itemcode = a.itemcode
