-- Per snapshot date, late rows (3 days or more) and the longest delay in hours.
SELECT upload_date, count(*) AS total_rows,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(CAST(upload_date AS TIMESTAMP)) >= 3 * 86400000000) AS late_rows,
  max(epoch_us(received_at) - epoch_us(CAST(upload_date AS TIMESTAMP))) / 3600000000.0 AS max_delay_hours
FROM price_snapshots WHERE upload_date IS NOT NULL GROUP BY upload_date
