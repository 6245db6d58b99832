-- The nearest cheaper store of every store on the map, by comparing every two of them.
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
),
placed AS (
  SELECT i.store_code, i.average_price_diff, s.latitude, s.longitude
  FROM idx i JOIN store_directory s ON s.store_code = i.store_code
  WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 AND s.latitude <> 0 AND s.longitude <> 0
),
pairs AS (
  SELECT a.store_code, b.store_code AS nearest_store, b.average_price_diff AS nearest_diff,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM placed a JOIN placed b ON b.average_price_diff < a.average_price_diff - 1e-9
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY round(distance_km, 9), nearest_store) AS place FROM pairs
)
SELECT p.store_code, p.average_price_diff, r.nearest_store, r.distance_km, r.nearest_diff
FROM placed p LEFT JOIN ranked r ON r.store_code = p.store_code AND r.place = 1
