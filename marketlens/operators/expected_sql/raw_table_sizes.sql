SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS BIGINT) AS column_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count FROM sellers
UNION ALL
SELECT 'category_translation' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(2 AS BIGINT) AS column_count FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count FROM geolocation
