-- needs: clean_order_items, clean_orders, clean_customers, clean_products, clean_sellers
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, c.customer_unique_id,
       o.order_status, o.order_purchase_timestamp, o.purchase_month, p.product_category_name,
       p.product_category_name_english, p.product_category_label, s.seller_state, s.seller_city,
       c.customer_state, i.shipping_limit_date, i.price, i.freight_value, i.line_revenue,
       o.is_delivered, o.is_late_delivery,
       (p.product_category_name IS NULL OR p.product_category_name_english IS NULL
        OR p.product_category_name_english = 'unknown') AS missing_product_category_flag
FROM clean_order_items i
LEFT JOIN clean_orders o ON i.order_id = o.order_id
LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
LEFT JOIN clean_products p ON i.product_id = p.product_id
LEFT JOIN clean_sellers s ON i.seller_id = s.seller_id
