WITH spans AS (
    SELECT table_name, min(load_day) AS first_day, (SELECT max(load_day) FROM daily_loads) AS last_day
    FROM daily_loads
    GROUP BY table_name
), calendar AS (
    SELECT table_name, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS load_day
    FROM spans
), volumes AS (
    SELECT table_name, load_day, ifnull(row_count, 0) AS row_count
    FROM calendar LEFT JOIN daily_loads USING (table_name, load_day)
), compared AS (
    SELECT *, CASE WHEN count(*) OVER baseline = 28 THEN median(row_count::DOUBLE) OVER baseline END AS usual_rows
    FROM volumes
    WINDOW baseline AS (PARTITION BY table_name ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN usual_rows IS NULL THEN NULL
            WHEN abs(row_count - usual_rows) <= 4 * sqrt(usual_rows + 1) THEN 'usual'
            WHEN 3 * row_count < usual_rows THEN 'gap'
            WHEN row_count > 3 * usual_rows THEN 'glut'
            ELSE 'usual' END AS verdict
FROM compared
