WITH pauses AS (
    SELECT table_name, load_day, load_day - lag(load_day) OVER (PARTITION BY table_name ORDER BY load_day) AS pause
    FROM daily_loads
), sources AS (
    SELECT table_name, count(load_day) AS load_days, max(load_day) AS last_load_day,
           max(pause)::INTEGER AS longest_pause_days,
           ((SELECT max(load_day) FROM daily_loads) - max(load_day))::INTEGER AS days_behind
    FROM profile_row_counts LEFT JOIN pauses USING (table_name)
    GROUP BY table_name
)
SELECT *, load_days = 0 OR (load_days > 1 AND days_behind > longest_pause_days) AS is_stale
FROM sources
