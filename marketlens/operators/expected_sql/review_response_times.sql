-- needs: clean_reviews
SELECT strftime(CAST(review_creation_date AS DATE), '%Y-%m') AS review_month, review_score,
       CAST(count(*) AS BIGINT) AS review_count,
       CAST(count(epoch(review_answer_timestamp) - epoch(review_creation_date)) AS BIGINT) AS answered_count,
       avg((epoch(review_answer_timestamp) - epoch(review_creation_date)) / 86400.0 * 24) AS avg_answer_hours,
       CAST(count(*) FILTER (WHERE has_review_comment) AS BIGINT) AS commented_count
FROM clean_reviews GROUP BY ALL
