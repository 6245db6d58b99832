-- The two stores with the most different products, on the products both sell.
WITH listed AS (
  SELECT store_code, itemcode, min(itemprice) AS price
  FROM price_snapshots
  WHERE upload_date = (SELECT max(upload_date) FROM price_snapshots) AND itemprice > 0 AND itemcode IS NOT NULL
    AND store_code IN (SELECT store_code FROM store_directory)
  GROUP BY store_code, itemcode
),
ranked AS (
  SELECT store_code, row_number() OVER (ORDER BY count(*) DESC, store_code) AS place FROM listed GROUP BY store_code
),
names AS (
  SELECT itemcode, min(itemname) AS itemname FROM product_catalog GROUP BY itemcode
),
both_sell AS (
  SELECT a.itemcode, CAST(a.price AS DOUBLE) AS price_a, CAST(b.price AS DOUBLE) AS price_b
  FROM listed a JOIN listed b ON b.itemcode = a.itemcode
  WHERE a.store_code = (SELECT store_code FROM ranked WHERE place = 1) AND b.store_code = (SELECT store_code FROM ranked WHERE place = 2)
)
SELECT c.itemcode, n.itemname, c.price_a, c.price_b, (c.price_b - c.price_a) / c.price_a * 100 AS diff_pct,
  CASE WHEN c.price_a < c.price_b THEN 'a' WHEN c.price_a > c.price_b THEN 'b' ELSE 'same' END AS cheaper
FROM both_sell c LEFT JOIN names n ON n.itemcode = c.itemcode
