-- Score movement of stores scored on both of the two latest dates.
WITH dates AS (
  SELECT DISTINCT upload_date FROM price_snapshots WHERE upload_date IS NOT NULL
  ORDER BY upload_date DESC LIMIT 2
),
elig AS (
  SELECT p.upload_date, p.store_code, p.itemcode, p.itemprice FROM price_snapshots p
  WHERE p.upload_date IS NOT NULL AND p.itemprice > 0 AND p.upload_date IN (SELECT upload_date FROM dates)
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
hist AS (
  SELECT e.upload_date, e.store_code,
    avg((CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100) AS average_price_diff,
    count(DISTINCT e.itemcode) AS popular_item_count
  FROM elig e JOIN avgp a ON e.upload_date = a.upload_date AND e.itemcode = a.itemcode
  GROUP BY e.upload_date, e.store_code
),
d1 AS (SELECT max(upload_date) AS d FROM dates),
d0 AS (SELECT min(upload_date) AS d FROM dates WHERE (SELECT count(*) FROM dates) = 2)
SELECT c.store_code, p.average_price_diff AS previous_diff, c.average_price_diff AS current_diff,
  c.average_price_diff - p.average_price_diff AS change,
  p.popular_item_count AS previous_count, c.popular_item_count AS current_count
FROM hist c JOIN hist p ON c.store_code = p.store_code
WHERE c.upload_date = (SELECT d FROM d1) AND p.upload_date = (SELECT d FROM d0)
