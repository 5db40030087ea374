-- needs: fact_orders
SELECT order_id, total_revenue, payment_total, order_item_count, payment_count, review_count,
       has_payment_variance_flag, is_late_delivery
FROM fact_orders
