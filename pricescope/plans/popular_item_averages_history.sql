-- Market averages of popular catalogued products for every snapshot date.
WITH elig AS (
  SELECT p.upload_date, p.store_code, p.itemcode, p.itemprice
  FROM price_snapshots p
  WHERE p.upload_date IS NOT NULL AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
)
SELECT upload_date, itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price,
  count(DISTINCT store_code) AS store_count
FROM elig
WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
GROUP BY upload_date, itemcode
HAVING count(DISTINCT store_code) > 10
