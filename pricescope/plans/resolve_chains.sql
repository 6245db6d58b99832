-- Logo of each directory store through the ordered chain lookup.
SELECT s.store_code, s.chainname,
  CASE
      WHEN EXISTS (SELECT 1 FROM chain_logos l WHERE l.pattern = s.chainname) THEN
        (SELECT l.value FROM chain_logos l WHERE l.pattern = s.chainname ORDER BY l.priority LIMIT 1)
      WHEN EXISTS (SELECT 1 FROM chain_logos l WHERE contains(s.chainname, l.pattern)) THEN
        (SELECT l.value FROM chain_logos l WHERE contains(s.chainname, l.pattern) ORDER BY l.priority LIMIT 1)
      ELSE 'logos/default.png' END AS logo,
  CASE WHEN EXISTS (SELECT 1 FROM chain_logos l WHERE l.pattern = s.chainname) THEN 'exact'
    WHEN EXISTS (SELECT 1 FROM chain_logos l WHERE contains(s.chainname, l.pattern)) THEN 'contains'
    ELSE 'default' END AS match_kind
FROM store_directory s
