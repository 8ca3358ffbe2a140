-- The mainland in whole degrees.
SELECT count(*) AS total_rows, count(*) FILTER (lat < -34 OR lat > 5 OR lng < -74 OR lng > -34) AS coords_outside
FROM (SELECT read_number(geolocation_lat) AS lat, read_number(geolocation_lng) AS lng FROM raw_geolocation)
