WITH addresses (state, city) AS (
    SELECT customer_state, customer_city FROM stg_customers
    UNION ALL
    SELECT seller_state, seller_city FROM stg_sellers
), spellings AS (
    SELECT state, city, regexp_replace(lower(strip_accents(city)), '[^a-z0-9]', '', 'g') AS name, count(*) AS row_count
    FROM addresses
    WHERE state IS NOT NULL
    GROUP BY state, city
)
SELECT state, city, first_value(city) OVER (PARTITION BY state, name ORDER BY row_count DESC, city) AS usual_city,
       row_count
FROM spellings
WHERE name <> ''
QUALIFY city <> usual_city
