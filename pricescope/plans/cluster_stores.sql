-- Grid clusters of placeable scored stores at zooms 6, 10, 14 and 15.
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
located AS (
  SELECT * FROM idx WHERE (latitude IS NOT NULL AND NOT isnan(latitude) AND NOT isinf(latitude)) AND (longitude IS NOT NULL AND NOT isnan(longitude) AND NOT isinf(longitude)) AND latitude <> 0 AND longitude <> 0
),
keyed AS (
  SELECT z.zoom,
    CAST(floor(4 * pow(2, z.zoom) * (longitude + 180) / 360) AS BIGINT) AS cell_x,
    CAST(floor(4 * pow(2, z.zoom) * (1 - asinh(tan(radians(greatest(least(latitude, 85.05), -85.05)))) / pi()) / 2) AS BIGINT) AS cell_y,
    CASE WHEN z.zoom >= 15 THEN store_code END AS cell_store,
    CASE WHEN (average_price_diff IS NOT NULL AND NOT isnan(average_price_diff) AND NOT isinf(average_price_diff)) THEN average_price_diff END AS score
  FROM located CROSS JOIN (VALUES (6), (10), (14), (15)) z(zoom)
)
SELECT CAST(zoom AS INTEGER) AS zoom, cell_x, cell_y, cell_store, count(*) AS store_count,
  coalesce(avg(score), 0.0) AS mean_diff, CASE WHEN coalesce(avg(score), 0.0) <= -8 THEN 'dark_green' WHEN coalesce(avg(score), 0.0) <= -3 THEN 'light_green'
    WHEN coalesce(avg(score), 0.0) <= 3 THEN 'yellow' WHEN coalesce(avg(score), 0.0) <= 8 THEN 'orange' WHEN coalesce(avg(score), 0.0) IS NOT NULL THEN 'red' END AS band
FROM keyed GROUP BY zoom, cell_x, cell_y, cell_store
