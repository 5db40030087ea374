-- needs: fact_orders
SELECT order_id, total_revenue, payment_total, payment_order_variance, payment_variance_abs
FROM fact_orders WHERE has_payment_variance_flag
