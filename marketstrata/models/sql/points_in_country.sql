-- The typed geolocation rows that staging keeps, before they are reduced to one per prefix.
SELECT read_integer(geolocation_zip_code_prefix) AS zip_code_prefix,
       read_coordinate(geolocation_lat) AS lat, read_coordinate(geolocation_lng) AS lng,
       trim(geolocation_city, ' ') AS city, trim(geolocation_state, ' ') AS state
FROM raw_geolocation
-- The country's bounding box in degrees.
WHERE lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -28.85
