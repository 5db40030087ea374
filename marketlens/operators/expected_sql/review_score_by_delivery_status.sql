-- needs: fact_delivery_performance, fact_orders
SELECT d.delivery_risk_status, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE f.review_count > 0) AS BIGINT) AS reviewed_orders,
       avg(f.avg_review_score) AS avg_review_score,
       CAST(count(*) FILTER (WHERE f.has_review_comment) AS DOUBLE) / count(*) AS comment_share
FROM fact_delivery_performance d JOIN fact_orders f ON d.order_id = f.order_id
GROUP BY d.delivery_risk_status
