-- Each filled value of a number or time column, and whether staging can read it.
SELECT table_name, column_name, value,
       CASE kind WHEN 'time' THEN read_time(value) IS NOT NULL
                 WHEN 'money' THEN read_money(value) IS NOT NULL
                 WHEN 'coordinate' THEN read_coordinate(value) IS NOT NULL
                 ELSE read_integer(value) IS NOT NULL END AS is_readable
FROM raw_cells JOIN typed_columns USING (table_name, column_name)
WHERE trim(value, ' ') <> ''
