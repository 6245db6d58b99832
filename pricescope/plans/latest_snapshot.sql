-- The newest non-null upload date.
SELECT max(upload_date) AS latest_date FROM price_snapshots
