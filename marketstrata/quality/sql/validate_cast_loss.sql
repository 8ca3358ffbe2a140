SELECT table_name, column_name, count(value) AS raw_filled, count(*) FILTER (is_readable) AS typed_filled,
       raw_filled - typed_filled AS lost, lost = 0 AS passed
FROM typed_columns LEFT JOIN filled_typed_cells USING (table_name, column_name)
GROUP BY table_name, column_name
