-- The store directory with non-finite coordinates as NULL.
SELECT store_code, storename, chainname, subchainname, storeid, address, city, zipcode,
  CASE WHEN isnan(latitude) OR isinf(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(longitude) OR isinf(longitude) THEN NULL ELSE longitude END AS longitude
FROM store_directory
