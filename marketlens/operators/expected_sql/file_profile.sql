SELECT 'customers' AS table_name, 'customers.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state' AS columns
FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
UNION ALL
SELECT 'order_headers' AS table_name, 'order_headers.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(8 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date' AS columns
FROM (SELECT count(*) AS n FROM order_headers GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)
UNION ALL
SELECT 'order_items' AS table_name, 'order_items.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value' AS columns
FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
UNION ALL
SELECT 'order_payments' AS table_name, 'order_payments.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'order_id, payment_sequential, payment_type, payment_installments, payment_value' AS columns
FROM (SELECT count(*) AS n FROM order_payments GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_reviews.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(7 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp' AS columns
FROM (SELECT count(*) AS n FROM order_reviews GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)
UNION ALL
SELECT 'products' AS table_name, 'products.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(9 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm' AS columns
FROM (SELECT count(*) AS n FROM products GROUP BY product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
UNION ALL
SELECT 'sellers' AS table_name, 'sellers.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(4 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'seller_id, seller_zip_code_prefix, seller_city, seller_state' AS columns
FROM (SELECT count(*) AS n FROM sellers GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state)
UNION ALL
SELECT 'category_translation' AS table_name, 'category_translation.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(2 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'product_category_name, product_category_name_english' AS columns
FROM (SELECT count(*) AS n FROM category_translation GROUP BY product_category_name, product_category_name_english)
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation.parquet' AS file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(5 AS BIGINT) AS column_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows, 'geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state' AS columns
FROM (SELECT count(*) AS n FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
