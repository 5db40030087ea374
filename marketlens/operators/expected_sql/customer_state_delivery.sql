-- needs: fact_delivery_performance
SELECT customer_state, purchase_month, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE is_delivered) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS DOUBLE) / nullif(count(*) FILTER (WHERE is_delivered), 0) AS late_delivery_rate,
       avg(CASE WHEN is_delivered THEN delivery_days END) AS avg_delivery_days
FROM fact_delivery_performance GROUP BY customer_state, purchase_month
