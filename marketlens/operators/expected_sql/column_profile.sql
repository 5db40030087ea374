SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(customer_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(customer_id AS VARCHAR) AS x FROM customers WHERE customer_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(customer_unique_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(customer_unique_id AS VARCHAR) AS x FROM customers WHERE customer_unique_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(customer_zip_code_prefix AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(customer_zip_code_prefix AS VARCHAR) AS x FROM customers WHERE customer_zip_code_prefix IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE customer_city IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(customer_city AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(customer_city AS VARCHAR) AS x FROM customers WHERE customer_city IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE customer_state IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(customer_state AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(customer_state AS VARCHAR) AS x FROM customers WHERE customer_state IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_id AS VARCHAR) AS x FROM order_headers WHERE order_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(customer_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(customer_id AS VARCHAR) AS x FROM order_headers WHERE customer_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_status IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_status AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_status AS VARCHAR) AS x FROM order_headers WHERE order_status IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_purchase_timestamp AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_purchase_timestamp AS VARCHAR) AS x FROM order_headers WHERE order_purchase_timestamp IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_approved_at AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_approved_at AS VARCHAR) AS x FROM order_headers WHERE order_approved_at IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_delivered_carrier_date AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_delivered_carrier_date AS VARCHAR) AS x FROM order_headers WHERE order_delivered_carrier_date IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_delivered_customer_date AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_delivered_customer_date AS VARCHAR) AS x FROM order_headers WHERE order_delivered_customer_date IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_estimated_delivery_date AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_estimated_delivery_date AS VARCHAR) AS x FROM order_headers WHERE order_estimated_delivery_date IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_id AS VARCHAR) AS x FROM order_items WHERE order_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS dtype,
       CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_item_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_item_id AS VARCHAR) AS x FROM order_items WHERE order_item_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_id AS VARCHAR) AS x FROM order_items WHERE product_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE seller_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(seller_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(seller_id AS VARCHAR) AS x FROM order_items WHERE seller_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(shipping_limit_date AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(shipping_limit_date AS VARCHAR) AS x FROM order_items WHERE shipping_limit_date IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE price IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(price AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(price AS VARCHAR) AS x FROM order_items WHERE price IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE freight_value IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(freight_value AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(freight_value AS VARCHAR) AS x FROM order_items WHERE freight_value IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_id AS VARCHAR) AS x FROM order_payments WHERE order_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS dtype,
       CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(payment_sequential AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(payment_sequential AS VARCHAR) AS x FROM order_payments WHERE payment_sequential IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE payment_type IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(payment_type AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(payment_type AS VARCHAR) AS x FROM order_payments WHERE payment_type IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(payment_installments AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(payment_installments AS VARCHAR) AS x FROM order_payments WHERE payment_installments IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE payment_value IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(payment_value AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(payment_value AS VARCHAR) AS x FROM order_payments WHERE payment_value IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE review_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(review_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(review_id AS VARCHAR) AS x FROM order_reviews WHERE review_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE order_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(order_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(order_id AS VARCHAR) AS x FROM order_reviews WHERE order_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE review_score IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(review_score AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(review_score AS VARCHAR) AS x FROM order_reviews WHERE review_score IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE review_comment_title IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE review_comment_title IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(review_comment_title AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(review_comment_title AS VARCHAR) AS x FROM order_reviews WHERE review_comment_title IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE review_comment_message IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE review_comment_message IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(review_comment_message AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(review_comment_message AS VARCHAR) AS x FROM order_reviews WHERE review_comment_message IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(review_creation_date AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(review_creation_date AS VARCHAR) AS x FROM order_reviews WHERE review_creation_date IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(review_answer_timestamp AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(review_answer_timestamp AS VARCHAR) AS x FROM order_reviews WHERE review_answer_timestamp IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_id AS VARCHAR) AS x FROM products WHERE product_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_category_name AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_category_name AS VARCHAR) AS x FROM products WHERE product_category_name IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_name_lenght IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_name_lenght IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_name_lenght AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_name_lenght AS VARCHAR) AS x FROM products WHERE product_name_lenght IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_description_lenght IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_description_lenght IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_description_lenght AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_description_lenght AS VARCHAR) AS x FROM products WHERE product_description_lenght IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_photos_qty IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_photos_qty IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_photos_qty AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_photos_qty AS VARCHAR) AS x FROM products WHERE product_photos_qty IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_weight_g IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_weight_g IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_weight_g AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_weight_g AS VARCHAR) AS x FROM products WHERE product_weight_g IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_length_cm IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_length_cm IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_length_cm AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_length_cm AS VARCHAR) AS x FROM products WHERE product_length_cm IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_height_cm IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_height_cm IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_height_cm AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_height_cm AS VARCHAR) AS x FROM products WHERE product_height_cm IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE product_width_cm IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_width_cm IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_width_cm AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_width_cm AS VARCHAR) AS x FROM products WHERE product_width_cm IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE seller_id IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(seller_id AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(seller_id AS VARCHAR) AS x FROM sellers WHERE seller_id IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(seller_zip_code_prefix AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(seller_zip_code_prefix AS VARCHAR) AS x FROM sellers WHERE seller_zip_code_prefix IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE seller_city IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE seller_city IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(seller_city AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(seller_city AS VARCHAR) AS x FROM sellers WHERE seller_city IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE seller_state IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(seller_state AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(seller_state AS VARCHAR) AS x FROM sellers WHERE seller_state IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM sellers
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_category_name AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_category_name AS VARCHAR) AS x FROM category_translation WHERE product_category_name IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE product_category_name_english IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(product_category_name_english AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(product_category_name_english AS VARCHAR) AS x FROM category_translation WHERE product_category_name_english IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(geolocation_zip_code_prefix AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) AS x FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(geolocation_lat AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(geolocation_lat AS VARCHAR) AS x FROM geolocation WHERE geolocation_lat IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'double' AS dtype,
       CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(geolocation_lng AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(geolocation_lng AS VARCHAR) AS x FROM geolocation WHERE geolocation_lng IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE geolocation_city IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE geolocation_city IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(geolocation_city AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(geolocation_city AS VARCHAR) AS x FROM geolocation WHERE geolocation_city IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS dtype,
       CAST(count(*) FILTER (WHERE geolocation_state IS NULL) AS BIGINT) AS missing_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(round(CAST(count(*) FILTER (WHERE geolocation_state IS NULL) AS DECIMAL(38,0)) / CAST(count(*) AS DECIMAL(38,0)), 4) AS DOUBLE) END AS missing_pct,
       CAST(count(DISTINCT CAST(geolocation_state AS VARCHAR)) AS BIGINT) AS unique_count,
       coalesce((SELECT string_agg(x, ' | ' ORDER BY x) FROM (SELECT CAST(geolocation_state AS VARCHAR) AS x FROM geolocation WHERE geolocation_state IS NOT NULL ORDER BY x LIMIT 3)), '') AS sample_values
FROM geolocation
