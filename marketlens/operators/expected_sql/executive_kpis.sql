-- needs: fact_orders, fact_order_items
WITH o AS (
  SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(count(*) FILTER (WHERE is_delivered) AS BIGINT) AS delivered_orders,
         count(*) FILTER (WHERE is_late_delivery) AS late,
         avg(delivery_days) AS avg_delivery_days,
         CAST(coalesce(sum(payment_order_variance), 0) AS DECIMAL(38,2)) AS payment_order_variance_total
  FROM fact_orders
), i AS (
  SELECT CAST(count(*) FILTER (WHERE missing_product_category_flag) AS BIGINT) AS missing_product_category_count
  FROM fact_order_items
)
SELECT total_revenue, total_orders, CAST(total_revenue AS DOUBLE) / nullif(total_orders, 0) AS average_order_value,
       delivered_orders, CAST(late AS DOUBLE) / nullif(delivered_orders, 0) AS late_delivery_rate,
       avg_delivery_days, missing_product_category_count, payment_order_variance_total
FROM o, i
