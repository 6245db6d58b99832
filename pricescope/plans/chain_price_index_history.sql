-- Per snapshot date and chain: scored stores and their mean score.
WITH elig AS (
  SELECT p.upload_date, p.store_code, p.itemcode, p.itemprice
  FROM price_snapshots p
  WHERE p.upload_date IS NOT NULL AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
avgp AS (
  SELECT upload_date, itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price
  FROM elig
  WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
  GROUP BY upload_date, itemcode HAVING count(DISTINCT store_code) > 10
),
per_store AS (
  SELECT e.upload_date, e.store_code,
    avg((CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100) AS average_price_diff,
    count(DISTINCT e.itemcode) AS popular_item_count
  FROM elig e JOIN avgp a ON e.upload_date = a.upload_date AND e.itemcode = a.itemcode
  GROUP BY e.upload_date, e.store_code
)
SELECT g.upload_date, s.chainname, count(*) AS store_count, avg(g.average_price_diff) AS mean_diff
FROM per_store g JOIN store_directory s ON g.store_code = s.store_code
GROUP BY g.upload_date, s.chainname
