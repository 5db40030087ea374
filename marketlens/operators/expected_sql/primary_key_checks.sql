SELECT 'customers' AS table_name, 'customer_id' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM customers GROUP BY customer_id)
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM order_headers GROUP BY order_id)
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE product_id IS NULL) AS nulls FROM products GROUP BY product_id)
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE seller_id IS NULL) AS nulls FROM sellers GROUP BY seller_id)
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE product_category_name IS NULL) AS nulls FROM category_translation GROUP BY product_category_name)
UNION ALL
SELECT 'order_items' AS table_name, 'order_id, order_item_id' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS nulls FROM order_items GROUP BY order_id, order_item_id)
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id, payment_sequential' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) AS nulls FROM order_payments GROUP BY order_id, payment_sequential)
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_key_count, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_key_count,
       CAST(sum(nulls) AS BIGINT) AS missing_key_rows,
       CASE WHEN sum(n) - count(*) = 0 AND sum(nulls) = 0 THEN 'Pass' ELSE 'Review' END AS status
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE review_id IS NULL) AS nulls FROM order_reviews GROUP BY review_id)
