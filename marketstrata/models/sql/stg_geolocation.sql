SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng,
       first(city ORDER BY city_votes DESC, city) AS city,
       first(state ORDER BY state_votes DESC, state) AS state
FROM (
    SELECT *, count(city) OVER (PARTITION BY zip_code_prefix, city) AS city_votes,
              count(state) OVER (PARTITION BY zip_code_prefix, state) AS state_votes
    FROM points_in_country
)
GROUP BY zip_code_prefix
