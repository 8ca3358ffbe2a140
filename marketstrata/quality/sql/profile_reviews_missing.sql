SELECT count(*) AS total_rows, count(*) FILTER (review_comment_title IS NULL) AS missing_title,
       count(*) FILTER (review_comment_message IS NULL) AS missing_message
FROM raw_order_reviews
