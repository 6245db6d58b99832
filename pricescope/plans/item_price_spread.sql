-- Per popular catalogued product on the latest snapshot: stores, lowest, highest and mean price, and the spread.
WITH snap AS (SELECT max(upload_date) AS d FROM price_snapshots),
elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice FROM price_snapshots p
  WHERE p.upload_date = (SELECT d FROM snap) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
)
SELECT itemcode, count(DISTINCT store_code) AS store_count,
  CAST(min(itemprice) AS DOUBLE) AS min_price, CAST(max(itemprice) AS DOUBLE) AS max_price,
  CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price,
  (CAST(max(itemprice) AS DOUBLE) - CAST(min(itemprice) AS DOUBLE)) / (CAST(sum(itemprice) AS DOUBLE) / count(*)) * 100 AS spread_pct
FROM elig
WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
GROUP BY itemcode HAVING count(DISTINCT store_code) > 10
