SELECT table_name, column_name,
       regexp_replace(regexp_replace(raw_value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS format,
       sum(row_count)::BIGINT AS row_count, count(*) AS spellings, min(raw_value) AS example
FROM profile_unreadable_values
GROUP BY ALL
