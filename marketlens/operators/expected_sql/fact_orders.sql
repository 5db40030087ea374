-- needs: clean_orders, clean_customers, order_item_rollup, order_payment_rollup, order_review_rollup
WITH j AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state,
         CAST(coalesce(i.item_price_total, 0) AS DECIMAL(28,2)) AS item_price_total,
         CAST(coalesce(i.freight_total, 0) AS DECIMAL(28,2)) AS freight_total,
         CAST(coalesce(i.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
         CAST(coalesce(p.payment_total, 0) AS DECIMAL(28,2)) AS payment_total,
         coalesce(i.order_item_count, 0) AS order_item_count,
         coalesce(i.unique_product_count, 0) AS unique_product_count,
         coalesce(i.unique_seller_count, 0) AS unique_seller_count,
         coalesce(i.missing_product_category_count, 0) AS missing_product_category_count,
         coalesce(p.payment_count, 0) AS payment_count, p.payment_methods,
         coalesce(p.max_payment_installments, 0) AS max_payment_installments,
         r.avg_review_score, coalesce(r.review_count, 0) AS review_count,
         coalesce(r.has_review_comment, false) AS has_review_comment
  FROM clean_orders o
  LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  LEFT JOIN order_item_rollup i ON o.order_id = i.order_id
  LEFT JOIN order_payment_rollup p ON o.order_id = p.order_id
  LEFT JOIN order_review_rollup r ON o.order_id = r.order_id
)
SELECT order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
       order_purchase_timestamp, purchase_date, purchase_month, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       is_delivered, delivery_days, estimated_delivery_days, days_late, is_late_delivery,
       item_price_total, freight_total, total_revenue, payment_total,
       CAST(payment_total - total_revenue AS DECIMAL(28,2)) AS payment_order_variance,
       CAST(abs(payment_total - total_revenue) AS DECIMAL(28,2)) AS payment_variance_abs,
       abs(payment_total - total_revenue) > 0.05 AS has_payment_variance_flag,
       order_item_count, unique_product_count, unique_seller_count, missing_product_category_count,
       payment_count, payment_methods, max_payment_installments, avg_review_score, review_count,
       has_review_comment, CAST(total_revenue AS DOUBLE) AS average_order_value
FROM j
