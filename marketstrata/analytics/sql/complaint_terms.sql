WITH worded AS (
    SELECT review_score <= 2 AS is_low,
           list_distinct(regexp_extract_all(lower(strip_accents(review_comment_message)), '[a-z]+')) AS terms
    FROM stg_order_reviews WHERE review_score IN (1, 2, 4, 5) AND len(terms) > 0
)
SELECT term, count(*) FILTER (is_low) AS low_reviews, count(*) FILTER (NOT is_low) AS high_reviews,
       ((low_reviews + 1) / (SELECT count(*) + 2 FROM worded WHERE is_low))
       / ((high_reviews + 1) / (SELECT count(*) + 2 FROM worded WHERE NOT is_low)) AS lift
FROM (SELECT is_low, unnest(terms) AS term FROM worded)
GROUP BY term HAVING low_reviews > 0
