-- Rule violations (unnumbered) and control totals.
CREATE OR REPLACE TEMPORARY VIEW sqlpath_rule_violations AS
SELECT 'products' AS source_table, CAST(product_id AS STRING) AS record_id,
       'product_category_name' AS field_name, 'Missing Product Category' AS issue_type,
       'Medium' AS severity,
       'Product is missing a source category or English category translation.' AS issue_description
FROM sqlpath_clean_products
WHERE product_category_name IS NULL OR product_category_name_english = 'unknown'
UNION ALL
SELECT 'orders', CAST(order_id AS STRING), 'order_delivered_customer_date',
       'Delivered Order Missing Delivery Date', 'High',
       'Order status is delivered but customer delivery timestamp is missing.'
FROM sqlpath_fact_orders WHERE is_delivered AND order_delivered_customer_date IS NULL
UNION ALL
SELECT 'orders', CAST(order_id AS STRING), 'delivery_days', 'Negative Delivery Days', 'Critical',
       'Customer delivery timestamp occurs before purchase timestamp.'
FROM sqlpath_fact_orders WHERE delivery_days < 0
UNION ALL
SELECT 'orders', CAST(order_id AS STRING), 'payment_order_variance',
       'Payment Does Not Reconcile To Order Total', 'High',
       'Payment total differs from item price plus freight total beyond tolerance.'
FROM sqlpath_fact_orders WHERE has_payment_variance_flag
UNION ALL
SELECT 'orders', CAST(order_id AS STRING), 'order_item_count', 'Order Missing Item Detail', 'High',
       'Order exists without matching order item rows.'
FROM sqlpath_fact_orders WHERE order_item_count = 0
UNION ALL
SELECT 'geolocation', 'table_summary', 'all_columns', 'Duplicate Geolocation Rows', 'Low',
       concat('Geolocation table contains ', CAST(extra AS STRING),
              ' duplicate rows; this table should be aggregated before joins.')
FROM (SELECT coalesce(sum(n - 1), 0) AS extra
      FROM (SELECT count(*) AS n FROM sqlpath_clean_geolocation
            GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
                     geolocation_city, geolocation_state))
WHERE extra > 0;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_control_totals AS
WITH o AS (
  SELECT count(DISTINCT order_id) AS total_orders, count_if(is_delivered) AS delivered_orders,
         count_if(is_late_delivery) AS late_delivery_count,
         count(DISTINCT customer_unique_id) AS unique_customers,
         coalesce(sum(item_price_total), 0) AS item_price_revenue,
         coalesce(sum(freight_total), 0) AS freight_revenue,
         coalesce(sum(total_revenue), 0) AS total_revenue,
         coalesce(sum(payment_total), 0) AS payment_revenue,
         coalesce(sum(payment_order_variance), 0) AS payment_order_variance_total,
         count_if(has_payment_variance_flag) AS payment_variance_order_count
  FROM sqlpath_fact_orders
), i AS (
  SELECT count_if(missing_product_category_flag) AS missing_product_category_count,
         count(DISTINCT seller_id) AS unique_sellers
  FROM sqlpath_fact_order_items
), q AS (SELECT count(*) AS data_quality_issue_count FROM sqlpath_rule_violations)
SELECT stack(14,
  'total_orders', CAST(total_orders AS DOUBLE),
  'delivered_orders', CAST(delivered_orders AS DOUBLE),
  'late_delivery_count', CAST(late_delivery_count AS DOUBLE),
  'unique_customers', CAST(unique_customers AS DOUBLE),
  'item_price_revenue', CAST(round(item_price_revenue, 2) AS DOUBLE),
  'freight_revenue', CAST(round(freight_revenue, 2) AS DOUBLE),
  'total_revenue', CAST(round(total_revenue, 2) AS DOUBLE),
  'payment_revenue', CAST(round(payment_revenue, 2) AS DOUBLE),
  'payment_order_variance_total', CAST(round(payment_order_variance_total, 2) AS DOUBLE),
  'payment_variance_order_count', CAST(payment_variance_order_count AS DOUBLE),
  'average_order_value', CASE WHEN total_orders > 0 THEN
    sign(total_revenue) * CAST((2 * CAST(abs(total_revenue) * 100 AS DECIMAL(30,0)) + total_orders) DIV (2 * total_orders) AS DOUBLE) / 100 END,
  'missing_product_category_count', CAST(missing_product_category_count AS DOUBLE),
  'unique_sellers', CAST(unique_sellers AS DOUBLE),
  'data_quality_issue_count', CAST(data_quality_issue_count AS DOUBLE)) AS (metric, value)
FROM o CROSS JOIN i CROSS JOIN q;
