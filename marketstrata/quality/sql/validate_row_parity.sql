WITH sizes AS (
    SELECT model AS name, row_count FROM build_all_models
    UNION ALL SELECT table_name, row_count FROM profile_row_counts
)
SELECT source.name AS source_name, target.name AS target_name, source.row_count AS source_rows,
       target.row_count AS target_rows,
       source_rows = target_rows OR (target_name = 'stg_geolocation' AND target_rows < source_rows) AS passed
FROM sizes target JOIN sizes source ON source.name = if(target.name LIKE 'stg%', 'raw', 'stg') || target.name[4:]
WHERE target.name[:3] IN ('stg', 'dim', 'fct')
