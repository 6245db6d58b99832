-- Chain names without a logo and their store counts.
SELECT s.chainname, count(*) AS store_count FROM store_directory s
WHERE NOT EXISTS (SELECT 1 FROM chain_logos l WHERE contains(s.chainname, l.pattern))
GROUP BY s.chainname
