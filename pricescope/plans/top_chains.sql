-- The ten chains with the most directory rows.
SELECT CAST(row_number() OVER (ORDER BY store_count DESC, chainname ASC NULLS LAST) AS INTEGER) AS position,
  chainname, store_count
FROM (SELECT chainname, count(*) AS store_count FROM store_directory GROUP BY chainname)
ORDER BY store_count DESC, chainname ASC NULLS LAST LIMIT 10
