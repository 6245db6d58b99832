-- Store scores under the standard exclusions and with every directory store taking part.
WITH snap AS (
  SELECT p.store_code, p.itemcode, p.itemprice, s.chainname,
    coalesce(s.chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון') AND s.subchainname NOT IN ('Be', 'אונליין'), false) AS is_standard
  FROM price_snapshots p JOIN store_directory s ON s.store_code = p.store_code
  WHERE p.upload_date = (SELECT max(upload_date) FROM price_snapshots) AND p.itemprice > 0
    AND p.itemcode IN (SELECT itemcode FROM product_catalog)
),
runs AS (
  SELECT 'alternative' AS run, * FROM snap UNION ALL SELECT 'standard', * FROM snap WHERE is_standard
),
avgp AS (
  SELECT run, itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price
  FROM runs GROUP BY run, itemcode HAVING count(DISTINCT store_code) > 10
),
diffs AS (
  SELECT r.run, r.store_code, r.chainname, avg((CAST(r.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100) AS diff
  FROM runs r JOIN avgp a ON a.run = r.run AND a.itemcode = r.itemcode
  GROUP BY r.run, r.store_code, r.chainname
)
SELECT store_code, any_value(chainname) AS chainname, max(diff) FILTER (WHERE run = 'standard') AS standard_diff,
  max(diff) FILTER (WHERE run = 'alternative') AS alternative_diff
FROM diffs GROUP BY store_code
