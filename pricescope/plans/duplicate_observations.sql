-- Keys uploaded more than once and their price spread.
SELECT store_code, itemcode, upload_date, count(*) AS row_count,
  count(DISTINCT itemprice) AS distinct_prices, min(itemprice) AS min_price, max(itemprice) AS max_price
FROM price_snapshots
WHERE store_code IS NOT NULL AND itemcode IS NOT NULL AND upload_date IS NOT NULL
GROUP BY store_code, itemcode, upload_date HAVING count(*) > 1
