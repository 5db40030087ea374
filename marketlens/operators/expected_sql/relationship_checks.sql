SELECT 'order_headers' AS child_table, 'customer_id' AS child_key, 'customers' AS parent_table, 'customer_id' AS parent_key, CAST((SELECT count(customer_id) FROM order_headers) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM order_headers c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM order_headers c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id)) = 0 THEN 'Pass' ELSE 'Review' END AS status
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_key, 'order_headers' AS parent_table, 'order_id' AS parent_key, CAST((SELECT count(order_id) FROM order_items) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)) = 0 THEN 'Pass' ELSE 'Review' END AS status
UNION ALL
SELECT 'order_payments' AS child_table, 'order_id' AS child_key, 'order_headers' AS parent_table, 'order_id' AS parent_key, CAST((SELECT count(order_id) FROM order_payments) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM order_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM order_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)) = 0 THEN 'Pass' ELSE 'Review' END AS status
UNION ALL
SELECT 'order_reviews' AS child_table, 'order_id' AS child_key, 'order_headers' AS parent_table, 'order_id' AS parent_key, CAST((SELECT count(order_id) FROM order_reviews) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM order_reviews c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM order_reviews c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)) = 0 THEN 'Pass' ELSE 'Review' END AS status
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_key, 'products' AS parent_table, 'product_id' AS parent_key, CAST((SELECT count(product_id) FROM order_items) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) = 0 THEN 'Pass' ELSE 'Review' END AS status
UNION ALL
SELECT 'order_items' AS child_table, 'seller_id' AS child_key, 'sellers' AS parent_table, 'seller_id' AS parent_key, CAST((SELECT count(seller_id) FROM order_items) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM order_items c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM order_items c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id)) = 0 THEN 'Pass' ELSE 'Review' END AS status
UNION ALL
SELECT 'products' AS child_table, 'product_category_name' AS child_key, 'category_translation' AS parent_table, 'product_category_name' AS parent_key, CAST((SELECT count(product_category_name) FROM products) AS BIGINT) AS child_non_null_keys, CAST((SELECT count(*) FROM products c WHERE c.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) AS BIGINT) AS orphan_key_count, CASE WHEN (SELECT count(*) FROM products c WHERE c.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation p WHERE p.product_category_name = c.product_category_name)) = 0 THEN 'Pass' ELSE 'Review' END AS status
