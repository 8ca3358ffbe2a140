SELECT review_id, order_id, read_integer(review_score) AS review_score,
       trim(review_comment_title, ' ') AS review_comment_title,
       trim(review_comment_message, ' ') AS review_comment_message,
       read_time(review_creation_date) AS review_creation_date,
       read_time(review_answer_timestamp) AS review_answer_timestamp
FROM raw_order_reviews
