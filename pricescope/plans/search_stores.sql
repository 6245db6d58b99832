-- Scored stores whose name, chain, address or city holds both words of the term.
WITH elig AS (
  SELECT p.store_code, p.itemcode, p.itemprice
  FROM price_snapshots p
  WHERE p.upload_date = (SELECT max(upload_date) FROM price_snapshots) AND p.itemprice > 0
    AND p.store_code IN (
      SELECT store_code FROM store_directory
      WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
        AND subchainname NOT IN ('Be', 'אונליין'))
),
avgp AS (
  SELECT itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS average_price
  FROM elig
  WHERE itemcode IS NOT NULL AND itemcode IN (SELECT itemcode FROM product_catalog)
  GROUP BY itemcode HAVING count(DISTINCT store_code) > 10
),
idx AS (
  SELECT e.store_code, avg((CAST(e.itemprice AS DOUBLE) - a.average_price) / a.average_price * 100) AS average_price_diff
  FROM elig e JOIN avgp a ON e.itemcode = a.itemcode
  GROUP BY e.store_code
)
SELECT i.store_code, s.storename AS store_name, s.chainname, s.address, s.city, i.average_price_diff
FROM idx i JOIN store_directory s ON s.store_code = i.store_code
WHERE (SELECT bool_and(len(list_filter([s.storename, s.chainname, s.subchainname, s.address, s.city],
    lambda f: contains(regexp_replace(lower(f), '\p{Mn}', '', 'g'), w))) > 0)
  FROM unnest(['מרקט', 'נוה']) words(w))
