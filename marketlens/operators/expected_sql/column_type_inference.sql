SELECT 'customers' AS table_name, 'customer_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (customer_unique_id IS NOT NULL AND customer_unique_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (customer_unique_id IS NOT NULL AND customer_unique_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_unique_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (customer_unique_id IS NOT NULL AND customer_unique_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_unique_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CASE WHEN count(*) FILTER (WHERE (customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_zip_code_prefix, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_zip_code_prefix, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CASE WHEN count(*) FILTER (WHERE (customer_city IS NOT NULL AND customer_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (customer_city IS NOT NULL AND customer_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_city, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (customer_city IS NOT NULL AND customer_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_city, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CASE WHEN count(*) FILTER (WHERE (customer_state IS NOT NULL AND customer_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (customer_state IS NOT NULL AND customer_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_state, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (customer_state IS NOT NULL AND customer_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_state, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (customer_id IS NOT NULL AND customer_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(customer_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_status IS NOT NULL AND order_status NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_status IS NOT NULL AND order_status NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_status, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_status IS NOT NULL AND order_status NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_status, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_purchase_timestamp, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_purchase_timestamp, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_approved_at IS NOT NULL AND order_approved_at NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_approved_at IS NOT NULL AND order_approved_at NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_approved_at, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_approved_at IS NOT NULL AND order_approved_at NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_approved_at, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_delivered_carrier_date, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_delivered_carrier_date, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_delivered_customer_date, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_delivered_customer_date, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_estimated_delivery_date, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_estimated_delivery_date, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, any_value('bigint') AS inferred_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (seller_id IS NOT NULL AND seller_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (seller_id IS NOT NULL AND seller_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (seller_id IS NOT NULL AND seller_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CASE WHEN count(*) FILTER (WHERE (shipping_limit_date IS NOT NULL AND shipping_limit_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (shipping_limit_date IS NOT NULL AND shipping_limit_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(shipping_limit_date, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (shipping_limit_date IS NOT NULL AND shipping_limit_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(shipping_limit_date, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CASE WHEN count(*) FILTER (WHERE (price IS NOT NULL AND price NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (price IS NOT NULL AND price NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(price, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (price IS NOT NULL AND price NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(price, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CASE WHEN count(*) FILTER (WHERE (freight_value IS NOT NULL AND freight_value NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (freight_value IS NOT NULL AND freight_value NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(freight_value, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (freight_value IS NOT NULL AND freight_value NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(freight_value, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, any_value('bigint') AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CASE WHEN count(*) FILTER (WHERE (payment_type IS NOT NULL AND payment_type NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (payment_type IS NOT NULL AND payment_type NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(payment_type, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (payment_type IS NOT NULL AND payment_type NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(payment_type, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CASE WHEN count(*) FILTER (WHERE (payment_installments IS NOT NULL AND payment_installments NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (payment_installments IS NOT NULL AND payment_installments NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(payment_installments, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (payment_installments IS NOT NULL AND payment_installments NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(payment_installments, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CASE WHEN count(*) FILTER (WHERE (payment_value IS NOT NULL AND payment_value NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (payment_value IS NOT NULL AND payment_value NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(payment_value, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (payment_value IS NOT NULL AND payment_value NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(payment_value, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_id IS NOT NULL AND review_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (review_id IS NOT NULL AND review_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (review_id IS NOT NULL AND review_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (order_id IS NOT NULL AND order_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(order_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_score IS NOT NULL AND review_score NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (review_score IS NOT NULL AND review_score NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_score, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (review_score IS NOT NULL AND review_score NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_score, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_comment_title IS NOT NULL AND review_comment_title NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (review_comment_title IS NOT NULL AND review_comment_title NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_comment_title, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (review_comment_title IS NOT NULL AND review_comment_title NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_comment_title, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_comment_message IS NOT NULL AND review_comment_message NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (review_comment_message IS NOT NULL AND review_comment_message NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_comment_message, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (review_comment_message IS NOT NULL AND review_comment_message NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_comment_message, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_creation_date IS NOT NULL AND review_creation_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (review_creation_date IS NOT NULL AND review_creation_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_creation_date, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (review_creation_date IS NOT NULL AND review_creation_date NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_creation_date, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_answer_timestamp IS NOT NULL AND review_answer_timestamp NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (review_answer_timestamp IS NOT NULL AND review_answer_timestamp NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_answer_timestamp, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (review_answer_timestamp IS NOT NULL AND review_answer_timestamp NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(review_answer_timestamp, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (product_id IS NOT NULL AND product_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CASE WHEN count(*) FILTER (WHERE (product_category_name IS NOT NULL AND product_category_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (product_category_name IS NOT NULL AND product_category_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_category_name, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (product_category_name IS NOT NULL AND product_category_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_category_name, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, any_value('double') AS inferred_type FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (seller_id IS NOT NULL AND seller_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (seller_id IS NOT NULL AND seller_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_id, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (seller_id IS NOT NULL AND seller_id NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_id, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CASE WHEN count(*) FILTER (WHERE (seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_zip_code_prefix, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_zip_code_prefix, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CASE WHEN count(*) FILTER (WHERE (seller_city IS NOT NULL AND seller_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (seller_city IS NOT NULL AND seller_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_city, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (seller_city IS NOT NULL AND seller_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_city, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CASE WHEN count(*) FILTER (WHERE (seller_state IS NOT NULL AND seller_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (seller_state IS NOT NULL AND seller_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_state, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (seller_state IS NOT NULL AND seller_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(seller_state, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM sellers
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CASE WHEN count(*) FILTER (WHERE (product_category_name IS NOT NULL AND product_category_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (product_category_name IS NOT NULL AND product_category_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_category_name, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (product_category_name IS NOT NULL AND product_category_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_category_name, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CASE WHEN count(*) FILTER (WHERE (product_category_name_english IS NOT NULL AND product_category_name_english NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (product_category_name_english IS NOT NULL AND product_category_name_english NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_category_name_english, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (product_category_name_english IS NOT NULL AND product_category_name_english NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(product_category_name_english, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CASE WHEN count(*) FILTER (WHERE (geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(geolocation_zip_code_prefix, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(geolocation_zip_code_prefix, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, any_value('double') AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, any_value('double') AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CASE WHEN count(*) FILTER (WHERE (geolocation_city IS NOT NULL AND geolocation_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (geolocation_city IS NOT NULL AND geolocation_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(geolocation_city, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (geolocation_city IS NOT NULL AND geolocation_city NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(geolocation_city, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CASE WHEN count(*) FILTER (WHERE (geolocation_state IS NOT NULL AND geolocation_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN'))) = 0 THEN 'string' WHEN coalesce(bool_and(NOT (geolocation_state IS NOT NULL AND geolocation_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(geolocation_state, '[+-]?\d+')), true) THEN 'bigint' WHEN coalesce(bool_and(NOT (geolocation_state IS NOT NULL AND geolocation_state NOT IN ('', 'NA', 'N/A', 'null', 'NaN')) OR regexp_full_match(geolocation_state, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')), true) THEN 'double' ELSE 'string' END AS inferred_type FROM geolocation
