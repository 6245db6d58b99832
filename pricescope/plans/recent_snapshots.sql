-- Row counts of the ten newest upload dates, NULL first.
SELECT CAST(row_number() OVER (ORDER BY upload_date DESC NULLS FIRST) AS INTEGER) AS position,
  upload_date, record_count
FROM (SELECT upload_date, count(*) AS record_count FROM price_snapshots GROUP BY upload_date)
ORDER BY upload_date DESC NULLS FIRST LIMIT 10
