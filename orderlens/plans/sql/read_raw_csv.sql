-- uses: parsed_review_records
SELECT record_id, file_name, fields[1] AS review_id, fields[2] AS order_id,
    fields[3] AS review_score, fields[4] AS review_comment_title,
    fields[5] AS review_comment_message, fields[6] AS review_creation_date,
    fields[7] AS review_answer_timestamp
FROM parsed_review_records
QUALIFY bool_and(is_sound) OVER (PARTITION BY file_name)
