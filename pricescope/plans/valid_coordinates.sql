-- Directory stores with present, finite coordinates.
SELECT store_code, latitude, longitude FROM store_directory
WHERE (latitude IS NOT NULL AND NOT isnan(latitude) AND NOT isinf(latitude)) AND (longitude IS NOT NULL AND NOT isnan(longitude) AND NOT isinf(longitude))
