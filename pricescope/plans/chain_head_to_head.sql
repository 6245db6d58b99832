-- Every two chains on the products both sell, each at its lowest price.
WITH elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice
  FROM price_snapshots p
  WHERE p.upload_date = (SELECT max(upload_date) FROM price_snapshots) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
lowest AS (
  SELECT s.chainname, e.itemcode, min(e.itemprice) AS price
  FROM elig e JOIN store_directory s ON s.store_code = e.store_code
  WHERE e.itemcode IS NOT NULL
  GROUP BY s.chainname, e.itemcode
)
SELECT a.chainname AS chain_a, b.chainname AS chain_b, count(*) AS shared_items,
  count(*) FILTER (WHERE a.price < b.price) AS a_cheaper,
  count(*) FILTER (WHERE a.price > b.price) AS b_cheaper,
  count(*) FILTER (WHERE a.price = b.price) AS same_price,
  avg((CAST(a.price AS DOUBLE) - CAST(b.price AS DOUBLE)) / ((CAST(a.price AS DOUBLE) + CAST(b.price AS DOUBLE)) / 2) * 100) AS mean_gap_pct
FROM lowest a JOIN lowest b ON a.itemcode = b.itemcode AND a.chainname < b.chainname
GROUP BY a.chainname, b.chainname
