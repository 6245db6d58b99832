-- Map band and color of each scored store.
WITH snap AS (SELECT max(upload_date) AS d FROM price_snapshots),
elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice FROM price_snapshots p
  WHERE p.upload_date = (SELECT d FROM snap) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
item_stores AS (
  SELECT itemcode, count(DISTINCT store_code) AS store_count
  FROM elig WHERE itemcode IS NOT NULL GROUP BY itemcode
),
avgp AS (
  SELECT itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price,
    count(DISTINCT store_code) AS store_count
  FROM elig
  WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
  GROUP BY itemcode HAVING count(DISTINCT store_code) > 10
),
gaps AS (
  SELECT e.store_code, e.itemcode,
    (CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100 AS gap
  FROM elig e JOIN avgp a ON e.itemcode = a.itemcode
),
idx AS (
  SELECT s.store_code, s.storename AS store_name, s.chainname, s.subchainname, s.storeid,
    s.address, s.city, s.zipcode, s.latitude, s.longitude,
    g.average_price_diff, g.popular_item_count
  FROM (SELECT store_code, avg(gap) AS average_price_diff,
          count(DISTINCT itemcode) AS popular_item_count
        FROM gaps GROUP BY store_code) g
  JOIN store_directory s ON g.store_code = s.store_code
)
SELECT store_code, average_price_diff, CASE WHEN average_price_diff <= -8 THEN 'dark_green' WHEN average_price_diff <= -3 THEN 'light_green'
    WHEN average_price_diff <= 3 THEN 'yellow' WHEN average_price_diff <= 8 THEN 'orange' WHEN average_price_diff IS NOT NULL THEN 'red' END AS band,
  CASE WHEN average_price_diff <= -8 THEN '#006400' WHEN average_price_diff <= -3 THEN '#32CD32'
    WHEN average_price_diff <= 3 THEN '#FFFF00' WHEN average_price_diff <= 8 THEN '#FF8C00' WHEN average_price_diff IS NOT NULL THEN '#FF0000' END AS color
FROM idx
