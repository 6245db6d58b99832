-- Directory stores the map cannot place, with the first problem.
SELECT * FROM (
  SELECT store_code,
    CASE WHEN latitude IS NULL THEN 'missing' WHEN isnan(latitude) OR isinf(latitude) THEN 'non_finite'
      WHEN longitude IS NULL THEN 'missing' WHEN isnan(longitude) OR isinf(longitude) THEN 'non_finite' END AS reason
  FROM store_directory) WHERE reason IS NOT NULL
