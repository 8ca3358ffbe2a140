WITH figures AS (
    SELECT 'completeness' AS dimension, * FROM profile_orders_missing
    UNION ALL BY NAME SELECT 'completeness' AS dimension, * FROM profile_products_missing
    UNION ALL BY NAME SELECT 'completeness' AS dimension, * FROM profile_reviews_missing
    UNION ALL BY NAME SELECT 'uniqueness' AS dimension, * EXCLUDE (avg_rows_per_zip) FROM profile_geo_dups
    UNION ALL BY NAME SELECT 'granularity' AS dimension, * FROM profile_customer_grain
    UNION ALL BY NAME SELECT 'validity' AS dimension, * FROM profile_coords_outside
    UNION ALL BY NAME SELECT 'integrity' AS dimension, * FROM profile_orphan_items
    UNION ALL BY NAME SELECT 'integrity' AS dimension, count(*) AS untranslated_categories
                      FROM profile_untranslated_categories
    UNION ALL BY NAME SELECT 'types' AS dimension, * FROM profile_ts_parse
    UNION ALL BY NAME SELECT 'types' AS dimension, * FROM profile_price_parse
)
SELECT dimension, metric, value::DOUBLE AS value
FROM figures UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (dimension, total_rows))))
UNION ALL SELECT 'uniqueness', 'avg_rows_per_zip', avg_rows_per_zip FROM profile_geo_dups
