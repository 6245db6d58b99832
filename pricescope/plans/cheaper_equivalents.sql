-- Products by price per kilogram, litre or piece, within the same name without its pack size.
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
priced AS (
  SELECT e.*, a.average_price FROM elig e JOIN avgp a ON e.itemcode = a.itemcode
),
placed AS (
  SELECT itemcode, itemprice, row_number() OVER (PARTITION BY itemcode ORDER BY itemprice) AS place,
    count(*) OVER (PARTITION BY itemcode) AS n
  FROM priced
),
middles AS (
  SELECT itemcode, min(itemprice) + max(itemprice) AS middle_sum
  FROM placed WHERE place = (n + 1) // 2 OR place = n // 2 + 1
  GROUP BY itemcode
),
judged AS (
  SELECT p.*, m.middle_sum, 2 * p.itemprice > 10 * m.middle_sum OR 20 * p.itemprice < m.middle_sum AS is_outlier
  FROM priced p JOIN middles m ON p.itemcode = m.itemcode
),
names AS (
  SELECT itemcode, min(itemname) AS itemname FROM product_catalog GROUP BY itemcode
),
sized AS (
  SELECT *, regexp_extract_all(itemname, '[0-9]+(?:[.][0-9]+)? *(?:גרם|ק"ג|מ"ל|ליטר|יח'')')[-1] AS size FROM names
),
cut AS (
  SELECT itemcode, size, length(string_split(itemname, size)[-1]) AS rest, itemname FROM sized WHERE size IS NOT NULL
),
kinds AS (
  SELECT itemcode,
    trim(regexp_replace(lower(left(itemname, length(itemname) - rest - length(size)) || right(itemname, rest)), ' +', ' ', 'g')) AS kind,
    CASE WHEN size LIKE '%גרם' OR size LIKE '%ק"ג' THEN 'kg' WHEN size LIKE '%יח''' THEN 'piece' ELSE 'l' END AS unit,
    CAST(regexp_extract(size, '[0-9.]+') AS DOUBLE) / CASE WHEN size LIKE '%גרם' OR size LIKE '%מ"ל' THEN 1000 ELSE 1 END AS quantity
  FROM cut
),
pack_prices AS (
  SELECT k.*, m.price / k.quantity AS unit_price
  FROM kinds k
  JOIN (SELECT itemcode, CAST(sum(itemprice) AS DOUBLE) / count(*) AS price FROM judged WHERE NOT is_outlier GROUP BY itemcode) m
    ON m.itemcode = k.itemcode
  WHERE k.quantity > 0 AND k.kind <> ''
),
compared AS (
  SELECT *, unit_price / min(unit_price) OVER (PARTITION BY kind, unit) AS price_ratio FROM pack_prices
)
SELECT *, min(itemcode) FILTER (WHERE price_ratio <= 1 + 1e-9) OVER (PARTITION BY kind, unit) AS cheapest_item FROM compared
