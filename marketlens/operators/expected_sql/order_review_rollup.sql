-- needs: clean_reviews
SELECT order_id, avg(review_score) AS avg_review_score, CAST(count(*) AS BIGINT) AS review_count,
       coalesce(bool_or(has_review_comment), false) AS has_review_comment
FROM clean_reviews GROUP BY order_id
