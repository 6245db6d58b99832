-- Directory stores left after the exact chain and sub-chain exclusions.
SELECT store_code, chainname, subchainname
FROM store_directory
WHERE chainname NOT IN ('סופר פארם', 'Yellow', 'דור אלון')
  AND subchainname NOT IN ('Be', 'אונליין')
