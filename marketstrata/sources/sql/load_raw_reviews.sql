SELECT cells['review_id'] AS review_id, cells['order_id'] AS order_id, cells['review_score'] AS review_score,
       cells['review_comment_title'] AS review_comment_title,
       cells['review_comment_message'] AS review_comment_message,
       cells['review_creation_date'] AS review_creation_date,
       cells['review_answer_timestamp'] AS review_answer_timestamp, file_path AS source_file
FROM loaded_records WHERE table_name = 'raw_order_reviews'
