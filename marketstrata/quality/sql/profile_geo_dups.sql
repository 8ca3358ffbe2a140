SELECT count(*) AS geolocation_rows, count(DISTINCT geolocation_zip_code_prefix) AS unique_zips,
       geolocation_rows / nullif(unique_zips, 0) AS avg_rows_per_zip
FROM raw_geolocation
