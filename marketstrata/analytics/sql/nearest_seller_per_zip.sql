WITH demand AS (
    SELECT customer_zip_code_prefix, customer_lat, customer_lng, count(*) AS customers
    FROM dim_customers WHERE customer_lat IS NOT NULL GROUP BY ALL
), supply AS (
    SELECT seller_zip_code_prefix, seller_lat, seller_lng, count(*) AS sellers
    FROM dim_sellers WHERE seller_lat IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT ON (customer_zip_code_prefix) customer_zip_code_prefix, customers, seller_zip_code_prefix,
       2 * 6371 * asin(sqrt(
           sin(radians(seller_lat - customer_lat) / 2) ** 2
           + cos(radians(customer_lat)) * cos(radians(seller_lat)) * sin(radians(seller_lng - customer_lng) / 2) ** 2
       )) AS distance_km, sellers
FROM demand LEFT JOIN supply ON true
ORDER BY customer_zip_code_prefix, distance_km, seller_zip_code_prefix
