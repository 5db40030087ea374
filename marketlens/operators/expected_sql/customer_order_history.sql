-- needs: fact_orders
SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(DISTINCT order_id) >= 2 AS is_repeat_customer,
       CAST(count(DISTINCT customer_state) AS BIGINT) AS state_count
FROM fact_orders GROUP BY customer_unique_id
