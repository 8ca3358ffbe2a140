-- The nine files of a complete drop, each with its raw table.
SELECT name || '_dataset.csv' AS file_name, 'raw_' || name AS table_name
FROM unnest(['orders', 'customers', 'order_items', 'order_payments', 'order_reviews',
             'products', 'sellers', 'geolocation', 'category_translation']) sources(name)
