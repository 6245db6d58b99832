-- Price rows the index can never use, with the first failing check.
SELECT * FROM (
  SELECT p.store_code, p.itemcode, p.itemprice, p.upload_date, p.received_at,
    CASE WHEN p.store_code IS NULL THEN 'missing_store'
      WHEN p.itemcode IS NULL THEN 'missing_item'
      WHEN p.upload_date IS NULL THEN 'missing_date'
      WHEN p.itemprice IS NULL THEN 'missing_price'
      WHEN p.itemprice <= 0 THEN 'non_positive_price'
      WHEN NOT EXISTS (SELECT 1 FROM store_directory s WHERE s.store_code = p.store_code) THEN 'unknown_store'
    END AS reason
  FROM price_snapshots p) WHERE reason IS NOT NULL
