-- Dimensions, facts and monthly KPIs over the cleaning views.
CREATE OR REPLACE TEMPORARY VIEW sqlpath_dim_customer AS
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM sqlpath_clean_customers;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_dim_product AS
SELECT DISTINCT product_id, product_category_name, product_category_name_english, product_category_label,
       product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM sqlpath_clean_products;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_dim_seller AS
SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sqlpath_clean_sellers;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_fact_order_items AS
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, c.customer_unique_id,
       o.order_status, o.order_purchase_timestamp, o.purchase_month, p.product_category_name,
       p.product_category_name_english, p.product_category_label, s.seller_state, s.seller_city,
       c.customer_state, i.shipping_limit_date, i.price, i.freight_value, i.line_revenue,
       o.is_delivered, o.is_late_delivery,
       (p.product_category_name IS NULL OR p.product_category_name_english IS NULL
        OR p.product_category_name_english = 'unknown') AS missing_product_category_flag
FROM sqlpath_clean_order_items i
LEFT JOIN sqlpath_clean_products p ON i.product_id = p.product_id
LEFT JOIN sqlpath_clean_sellers s ON i.seller_id = s.seller_id
LEFT JOIN (sqlpath_clean_orders o LEFT JOIN sqlpath_clean_customers c ON o.customer_id = c.customer_id)
  ON i.order_id = o.order_id;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_fact_payments AS
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.order_status, o.order_purchase_timestamp, o.purchase_month
FROM sqlpath_clean_payments p LEFT JOIN sqlpath_clean_orders o ON p.order_id = o.order_id;

-- Lines, payments and reviews of an order are gathered in one grouping; each row carries one of the three.
CREATE OR REPLACE TEMPORARY VIEW sqlpath_fact_orders AS
WITH activity AS (
  SELECT order_id, struct(order_item_id, product_id, seller_id, price, freight_value, line_revenue,
                          missing_product_category_flag) AS line, NULL AS payment, NULL AS review
  FROM sqlpath_fact_order_items
  UNION ALL
  SELECT order_id, NULL, struct(payment_sequential, payment_type, payment_installments, payment_value), NULL
  FROM sqlpath_clean_payments
  UNION ALL
  SELECT order_id, NULL, NULL, struct(review_score, has_review_comment) FROM sqlpath_clean_reviews
), totals AS (
  SELECT order_id AS total_of,
         sum(line.price) AS prices, sum(line.freight_value) AS freights, sum(line.line_revenue) AS revenue,
         count(line.order_item_id) AS lines, size(collect_set(line.product_id)) AS products,
         size(collect_set(line.seller_id)) AS sellers, count_if(line.missing_product_category_flag) AS unnamed,
         sum(payment.payment_value) AS paid, count(payment.payment_sequential) AS payments,
         max(payment.payment_installments) AS installments,
         CASE WHEN count(payment.payment_type) > 0
              THEN array_join(sort_array(collect_set(payment.payment_type)), ', ') END AS methods,
         avg(review.review_score) AS score, count(review) AS reviews, bool_or(review.has_review_comment) AS commented
  FROM activity GROUP BY order_id
)
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
       o.order_purchase_timestamp, o.purchase_date, o.purchase_month, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.is_delivered, o.delivery_days, o.estimated_delivery_days, o.days_late, o.is_late_delivery,
       CAST(coalesce(prices, 0) AS DECIMAL(28,2)) AS item_price_total,
       CAST(coalesce(freights, 0) AS DECIMAL(28,2)) AS freight_total,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS payment_total,
       CAST(coalesce(paid, 0) - coalesce(revenue, 0) AS DECIMAL(28,2)) AS payment_order_variance,
       CAST(abs(coalesce(paid, 0) - coalesce(revenue, 0)) AS DECIMAL(28,2)) AS payment_variance_abs,
       abs(coalesce(paid, 0) - coalesce(revenue, 0)) > 0.05 AS has_payment_variance_flag,
       coalesce(lines, 0) AS order_item_count, CAST(coalesce(products, 0) AS BIGINT) AS unique_product_count,
       CAST(coalesce(sellers, 0) AS BIGINT) AS unique_seller_count, coalesce(unnamed, 0) AS missing_product_category_count,
       coalesce(payments, 0) AS payment_count, methods AS payment_methods,
       coalesce(installments, 0) AS max_payment_installments, score AS avg_review_score,
       coalesce(reviews, 0) AS review_count, coalesce(commented, false) AS has_review_comment,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS average_order_value
FROM sqlpath_clean_orders o
LEFT JOIN totals ON order_id = total_of
LEFT JOIN sqlpath_clean_customers c ON o.customer_id = c.customer_id;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_fact_delivery_performance AS
SELECT order_id, customer_id, customer_state, order_status, purchase_month, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date, is_delivered, delivery_days,
       estimated_delivery_days, days_late, is_late_delivery, total_revenue,
       CASE WHEN is_late_delivery THEN 'Delivered Late'
            WHEN is_delivered THEN 'Delivered On Time'
            ELSE 'Not Delivered' END AS delivery_risk_status
FROM sqlpath_fact_orders;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_monthly_kpi_summary AS
WITH by_month AS (
  SELECT purchase_month,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(item_price_total) AS DECIMAL(38,2)) AS item_price_revenue,
         CAST(sum(freight_total) AS DECIMAL(38,2)) AS freight_revenue,
         CAST(sum(payment_total) AS DECIMAL(38,2)) AS payment_revenue,
         CAST(sum(payment_order_variance) AS DECIMAL(38,2)) AS payment_order_variance,
         count(DISTINCT order_id) AS total_orders,
         count_if(is_delivered) AS delivered_orders,
         count_if(is_late_delivery) AS late_delivery_count,
         CAST(avg(CAST(delivery_days AS DECIMAL(38,18))) AS DOUBLE) AS avg_delivery_days,
         count(DISTINCT customer_unique_id) AS unique_customers
  FROM sqlpath_fact_orders GROUP BY purchase_month
), sellers AS (
  SELECT purchase_month, count(DISTINCT seller_id) AS unique_sellers
  FROM sqlpath_fact_order_items GROUP BY purchase_month
)
SELECT m.purchase_month, total_revenue, item_price_revenue, freight_revenue, payment_revenue,
       payment_order_variance, total_orders, delivered_orders, late_delivery_count, avg_delivery_days,
       unique_customers, coalesce(s.unique_sellers, 0) AS unique_sellers,
       try_divide(CAST(total_revenue AS DOUBLE), CAST(total_orders AS DOUBLE)) AS average_order_value,
       try_divide(CAST(late_delivery_count AS DOUBLE), CAST(delivered_orders AS DOUBLE)) AS late_delivery_rate
FROM by_month m LEFT JOIN sellers s ON m.purchase_month <=> s.purchase_month
ORDER BY m.purchase_month ASC NULLS FIRST;
