-- needs: fact_order_items, fact_orders
WITH o AS (
  SELECT seller_id, purchase_month, order_id, sum(line_revenue) AS rev,
         bool_or(coalesce(is_delivered, false)) AS d, bool_or(coalesce(is_late_delivery, false)) AS l
  FROM fact_order_items GROUP BY seller_id, purchase_month, order_id
), s AS (
  SELECT order_id, avg(avg_review_score) AS score FROM fact_orders
  WHERE avg_review_score IS NOT NULL GROUP BY order_id
)
SELECT seller_id, purchase_month, CAST(sum(rev) AS DECIMAL(38,2)) AS line_revenue,
       CAST(count(o.order_id) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE d) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE l) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE l) AS DOUBLE) / nullif(count(*) FILTER (WHERE d), 0) AS late_delivery_rate,
       avg(s.score) AS avg_review_score
FROM o LEFT JOIN s ON o.order_id = s.order_id
GROUP BY seller_id, purchase_month
