-- needs: fact_order_items
WITH o AS (
  SELECT product_category_label, order_id, bool_or(coalesce(is_delivered, false)) AS d, bool_or(coalesce(is_late_delivery, false)) AS l
  FROM fact_order_items GROUP BY product_category_label, order_id
)
SELECT product_category_label, CAST(count(order_id) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE d) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE l) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE l) AS DOUBLE) / nullif(count(*) FILTER (WHERE d), 0) AS late_delivery_rate
FROM o GROUP BY product_category_label
