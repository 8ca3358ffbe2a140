-- The kind of value that staging reads in each typed column.
SELECT table_name, column_name,
       CASE WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'time'
            WHEN regexp_matches(column_name, '^price$|_value$') THEN 'money'
            WHEN regexp_matches(column_name, '_(lat|lng)$') THEN 'coordinate'
            WHEN regexp_matches(column_name, '_(prefix|installments|score|lenght|qty|g|cm)$') THEN 'integer'
       END AS kind
FROM (SELECT table_name, unnest(names) AS column_name FROM declared_columns)
WHERE kind IS NOT NULL
