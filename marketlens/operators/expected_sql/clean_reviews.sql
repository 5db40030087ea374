SELECT review_id, order_id,
       CASE WHEN regexp_full_match(review_score, '[+-]?\d+(\.\d+)?') THEN try_cast(regexp_extract(review_score, '-?\d+') AS INTEGER) END AS review_score,
       review_comment_title, review_comment_message,
       CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
       CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp,
       coalesce(regexp_replace(review_comment_message, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') <> '', false)
         AS has_review_comment
FROM order_reviews
