-- Successive priced dates on which a product kept its price in a store.
WITH daily AS (
  SELECT store_code, itemcode, upload_date, itemprice
  FROM price_snapshots
  WHERE store_code IS NOT NULL AND itemcode IS NOT NULL AND upload_date IS NOT NULL AND itemprice > 0
  QUALIFY row_number() OVER (PARTITION BY store_code, itemcode, upload_date ORDER BY received_at DESC, itemprice) = 1
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY store_code, itemcode ORDER BY upload_date)
    - row_number() OVER (PARTITION BY store_code, itemcode, itemprice ORDER BY upload_date) AS run
  FROM daily
),
periods AS (
  SELECT store_code, itemcode, itemprice, min(upload_date) AS valid_from, max(upload_date) AS last_seen, count(*) AS date_count
  FROM runs GROUP BY store_code, itemcode, itemprice, run
)
SELECT *, CAST(itemprice - lag(itemprice) OVER pair AS DOUBLE) / CAST(lag(itemprice) OVER pair AS DOUBLE) * 100 AS change_pct,
  lead(valid_from) OVER pair IS NULL AS is_current
FROM periods
WINDOW pair AS (PARTITION BY store_code, itemcode ORDER BY valid_from)
