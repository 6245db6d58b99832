-- Products sold by more than 10 distinct eligible stores on the latest snapshot.
WITH snap AS (SELECT max(upload_date) AS d FROM price_snapshots)
SELECT p.itemcode, count(DISTINCT p.store_code) AS store_count
FROM price_snapshots p
WHERE p.upload_date = (SELECT d FROM snap) AND p.itemprice > 0 AND p.itemcode IS NOT NULL
  AND p.store_code IN (
    SELECT store_code FROM store_directory
    WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
      AND subchainname NOT IN ('Be', 'אונליין'))
GROUP BY p.itemcode
HAVING count(DISTINCT p.store_code) > 10
