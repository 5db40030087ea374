SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(order_purchase_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_purchase_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(order_purchase_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_purchase_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(order_purchase_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_purchase_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(order_purchase_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_purchase_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(order_approved_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_approved_at AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(order_approved_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_approved_at AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(order_approved_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_approved_at AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(order_approved_at AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_approved_at AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(order_delivered_carrier_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_carrier_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(order_delivered_carrier_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_carrier_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(order_delivered_carrier_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_carrier_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(order_delivered_carrier_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_carrier_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(order_delivered_customer_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_customer_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(order_delivered_customer_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_customer_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(order_delivered_customer_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_customer_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(order_delivered_customer_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_delivered_customer_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(order_estimated_delivery_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_estimated_delivery_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(order_estimated_delivery_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_estimated_delivery_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(order_estimated_delivery_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_estimated_delivery_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(order_estimated_delivery_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(order_estimated_delivery_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(shipping_limit_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(shipping_limit_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(shipping_limit_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(shipping_limit_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(shipping_limit_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(shipping_limit_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(shipping_limit_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(shipping_limit_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_items
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(review_creation_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_creation_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(review_creation_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_creation_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(review_creation_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_creation_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(review_creation_date AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_creation_date AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(count(CASE WHEN regexp_full_match(CAST(review_answer_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_answer_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS valid_date_count, CAST(count(*) - count(CASE WHEN regexp_full_match(CAST(review_answer_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_answer_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS BIGINT) AS invalid_or_missing_count, min(CASE WHEN regexp_full_match(CAST(review_answer_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_answer_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS min_date, max(CASE WHEN regexp_full_match(CAST(review_answer_timestamp AS VARCHAR), '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(CAST(review_answer_timestamp AS VARCHAR), '%Y-%m-%d %H:%M:%S') END) AS max_date
FROM order_reviews
