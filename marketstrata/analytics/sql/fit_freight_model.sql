-- Each rate is the slope of the freight on the part of its variable that the other variable does not explain.
WITH observed AS (
    SELECT freight_value::DOUBLE AS freight, product_weight_g / 1000 AS kg, km
    FROM shipments JOIN stg_products USING (product_id) WHERE freight + kg + km IS NOT NULL
), parts AS (
    SELECT *, kg - km * regr_slope(kg, km) OVER () AS own_kg, km - kg * regr_slope(km, kg) OVER () AS own_km
    FROM observed QUALIFY regr_r2(kg, km) OVER () < 1 - 1e-10
), fitted AS (
    SELECT regr_slope(freight, own_kg) OVER () AS per_kg, regr_slope(freight, own_km) OVER () AS per_km,
           freight - per_kg * kg - per_km * km AS rest
    FROM parts
)
SELECT (SELECT count(*) FROM observed) AS observations, avg(rest) AS base_charge,
       any_value(per_kg) AS per_kg, any_value(per_km) AS per_km, stddev_pop(rest) AS rmse
FROM fitted
