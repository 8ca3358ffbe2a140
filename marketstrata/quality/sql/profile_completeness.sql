SELECT table_name, column_name, count(present) AS total_rows, count(present) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(*) FILTER ((value LIKE ' %' OR value LIKE '% ') AND NOT regexp_full_match(value, ' *')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (SELECT table_name, unnest(names) AS column_name FROM declared_columns)
LEFT JOIN (SELECT *, true AS present FROM raw_cells) USING (table_name, column_name)
GROUP BY ALL
