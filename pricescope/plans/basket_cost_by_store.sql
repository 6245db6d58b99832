-- Cost of the basket of the 20 most widely sold catalogued popular products in each store selling all of it.
WITH snap AS (SELECT max(upload_date) AS d FROM price_snapshots),
elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice FROM price_snapshots p
  WHERE p.upload_date = (SELECT d FROM snap) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
popular AS (
  SELECT itemcode, count(DISTINCT store_code) AS store_count FROM elig
  WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
  GROUP BY itemcode HAVING count(DISTINCT store_code) > 10
),
basket AS (SELECT itemcode FROM popular ORDER BY store_count DESC, itemcode LIMIT 20),
per_store AS (
  SELECT store_code, count(*) AS basket_items, sum(mean_price) AS basket_cost FROM (
    SELECT store_code, itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS mean_price
    FROM elig WHERE itemcode IN (SELECT itemcode FROM basket) GROUP BY store_code, itemcode)
  GROUP BY store_code
),
full_basket AS (
  SELECT * FROM per_store WHERE basket_items = (SELECT count(*) FROM basket) AND (SELECT count(*) FROM basket) > 0
)
SELECT store_code, basket_items, basket_cost,
  (basket_cost - (SELECT min(basket_cost) FROM full_basket)) / (SELECT min(basket_cost) FROM full_basket) * 100 AS vs_cheapest_pct
FROM full_basket
