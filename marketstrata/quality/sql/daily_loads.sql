-- The rows loaded per raw table and UTC day.
SELECT table_name, make_timestamp(epoch_us(loaded_at))::DATE AS load_day, sum(row_count)::BIGINT AS row_count
FROM raw_source_file_counts
GROUP BY ALL
