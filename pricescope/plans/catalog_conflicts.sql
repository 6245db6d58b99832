-- Barcodes listed more than once and their distinct attribute sets.
SELECT itemcode, sum(copies) AS row_count, count(*) AS variant_count
FROM (SELECT itemcode, itemname, manufacturer, brand, category, count(*) AS copies
      FROM product_catalog GROUP BY ALL)
GROUP BY itemcode HAVING sum(copies) > 1
