-- Price volume from store codes missing in the directory.
SELECT store_code, upload_date, count(*) AS row_count,
  count(*) FILTER (WHERE itemprice > 0) AS positive_rows
FROM price_snapshots p
WHERE store_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_directory s WHERE s.store_code = p.store_code)
GROUP BY store_code, upload_date
