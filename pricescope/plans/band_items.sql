-- Each priced product banded against its market average with a 3% tolerance.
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
),
listed AS (
  SELECT DISTINCT p.store_code, p.itemcode, CAST(p.itemprice AS DOUBLE) AS price
  FROM price_snapshots p
  WHERE p.upload_date = (SELECT d FROM snap) AND p.itemprice > 0 AND p.itemcode IS NOT NULL
    AND p.store_code IN (SELECT store_code FROM store_directory)
),
attrs AS (
  SELECT itemcode, itemname, manufacturer, brand, category FROM (
    SELECT *, row_number() OVER (PARTITION BY itemcode ORDER BY itemname ASC NULLS LAST,
      manufacturer ASC NULLS LAST, brand ASC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM product_catalog) WHERE rn = 1
),
plist AS (
  SELECT l.store_code, l.itemcode, l.price, a.itemname, a.manufacturer, a.brand, a.category,
    v.average_price,
    CASE WHEN v.average_price > 0 THEN (l.price - v.average_price) / v.average_price * 100 END AS price_diff_pct
  FROM listed l LEFT JOIN attrs a ON l.itemcode = a.itemcode LEFT JOIN avgp v ON l.itemcode = v.itemcode
)
SELECT store_code, itemcode, price, price_diff_pct,
  CASE WHEN price_diff_pct < -3 THEN 'lower' WHEN price_diff_pct > 3 THEN 'higher' ELSE 'neutral' END AS band
FROM plist
