-- Prices more than ten times their product's median or less than a tenth of it.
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
priced AS (
  SELECT e.*, a.average_price FROM elig e JOIN avgp a ON e.itemcode = a.itemcode
),
placed AS (
  SELECT itemcode, itemprice, row_number() OVER (PARTITION BY itemcode ORDER BY itemprice) AS place,
    count(*) OVER (PARTITION BY itemcode) AS n
  FROM priced
),
middles AS (
  SELECT itemcode, min(itemprice) + max(itemprice) AS middle_sum
  FROM placed WHERE place = (n + 1) // 2 OR place = n // 2 + 1
  GROUP BY itemcode
),
judged AS (
  SELECT p.*, m.middle_sum, 2 * p.itemprice > 10 * m.middle_sum OR 20 * p.itemprice < m.middle_sum AS is_outlier
  FROM priced p JOIN middles m ON p.itemcode = m.itemcode
),
clean AS (
  SELECT itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS clean_average
  FROM judged WHERE NOT is_outlier GROUP BY itemcode
)
SELECT j.store_code, j.itemcode, j.itemprice, CAST(j.middle_sum AS DOUBLE) / 2 AS median_price, j.average_price, c.clean_average
FROM judged j LEFT JOIN clean c ON j.itemcode = c.itemcode
WHERE j.is_outlier
