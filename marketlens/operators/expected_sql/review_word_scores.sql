-- needs: clean_reviews
WITH reviews AS (
  SELECT DISTINCT review_id, order_id, review_score, review_comment_message FROM clean_reviews WHERE review_score IS NOT NULL
), words AS (
  SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}]+'))) AS word FROM reviews
)
SELECT word, count(*) AS review_count, avg(review_score) AS avg_review_score FROM words GROUP BY word
