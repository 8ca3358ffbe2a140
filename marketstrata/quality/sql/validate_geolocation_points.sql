WITH typed AS (
    SELECT read_integer(geolocation_zip_code_prefix) AS zip_code_prefix,
           read_coordinate(geolocation_lat) AS lat, read_coordinate(geolocation_lng) AS lng
    FROM raw_geolocation
), judged AS (
    -- The country's bounding box in degrees, the right and the wrong way round.
    SELECT zip_code_prefix, lat + lng IS NOT NULL AS is_readable,
           lat BETWEEN -33.75 AND 5.27 AND lng BETWEEN -73.99 AND -28.85 AS is_inside,
           lng BETWEEN -33.75 AND 5.27 AND lat BETWEEN -73.99 AND -28.85 AS is_inside_if_swapped
    FROM typed
)
SELECT zip_code_prefix, count(*) AS raw_points, count(*) FILTER (is_inside) AS kept_points,
       count(*) FILTER (NOT is_readable) AS unreadable_points,
       count(*) FILTER (is_inside_if_swapped AND NOT is_inside) AS swapped_points,
       raw_points - kept_points - unreadable_points - swapped_points AS abroad_points,
       zip_code_prefix IS NOT NULL AND kept_points > 0 AS is_located
FROM judged GROUP BY zip_code_prefix
