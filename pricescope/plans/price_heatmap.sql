-- Weighted mean score around each grid cell, by trying all cells in a box around each store.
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
  WHERE s.latitude BETWEEN -85 AND 85 AND s.longitude BETWEEN -180 AND 180 AND s.latitude <> 0 AND s.longitude <> 0
),
cells AS (
  SELECT p.*, CAST(floor(p.longitude * 100) AS BIGINT) + x.i AS cell_x, CAST(floor(p.latitude * 100) AS BIGINT) + y.i AS cell_y
  FROM placed p, range(-9, 10) x(i), range(-9, 10) y(i)
),
near AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians((cell_y + 0.5) / 100 - latitude) / 2), 2)
      + cos(radians(latitude)) * cos(radians((cell_y + 0.5) / 100)) * pow(sin(radians((cell_x + 0.5) / 100 - longitude) / 2), 2)))) AS km
  FROM cells
)
SELECT cell_x, cell_y, (cell_x + 0.5) / 100 AS longitude, (cell_y + 0.5) / 100 AS latitude, count(*) AS store_count,
  sum((5 - km) / 5 * average_price_diff) / sum((5 - km) / 5) AS heat
FROM near WHERE km < 5 GROUP BY cell_x, cell_y
