SELECT 'clean_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL SELECT 'clean_sellers', count(*), 4 FROM sellers
UNION ALL SELECT 'clean_products', count(*), 11 FROM products
UNION ALL SELECT 'clean_orders', count(*), 15 FROM order_headers
UNION ALL SELECT 'clean_order_items', count(*), 8 FROM order_items
UNION ALL SELECT 'clean_payments', count(*), 5 FROM order_payments
UNION ALL SELECT 'clean_reviews', count(*), 8 FROM order_reviews
UNION ALL SELECT 'clean_geolocation', count(*), 5 FROM geolocation
