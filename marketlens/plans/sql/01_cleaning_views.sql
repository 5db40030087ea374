-- Cleaning views over the raw tables (registered as raw_<name>). One row out per row in.
CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_customers AS
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(sqlpath_strip(customer_city)) AS customer_city,
       upper(sqlpath_strip(customer_state)) AS customer_state
FROM raw_customers;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_sellers AS
SELECT seller_id, seller_zip_code_prefix,
       lower(sqlpath_strip(seller_city)) AS seller_city,
       upper(sqlpath_strip(seller_state)) AS seller_state
FROM raw_sellers;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_geolocation AS
SELECT geolocation_zip_code_prefix, CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
       CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
       lower(sqlpath_strip(geolocation_city)) AS geolocation_city,
       upper(sqlpath_strip(geolocation_state)) AS geolocation_state
FROM raw_geolocation;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_products AS
WITH t AS (
  SELECT p.*, coalesce(c.product_category_name_english, 'unknown') AS english
  FROM raw_products p LEFT JOIN raw_category_translation c
    ON p.product_category_name = c.product_category_name
)
SELECT product_id, product_category_name, english AS product_category_name_english,
       CASE WHEN sqlpath_strip(initcap(replace(english, '_', ' '))) = '' THEN 'Unknown'
            ELSE initcap(replace(english, '_', ' ')) END AS product_category_label,
       CAST(product_name_lenght AS DOUBLE) AS product_name_lenght,
       CAST(product_description_lenght AS DOUBLE) AS product_description_lenght,
       CAST(product_photos_qty AS DOUBLE) AS product_photos_qty,
       CAST(product_weight_g AS DOUBLE) AS product_weight_g,
       CAST(product_length_cm AS DOUBLE) AS product_length_cm,
       CAST(product_height_cm AS DOUBLE) AS product_height_cm,
       CAST(product_width_cm AS DOUBLE) AS product_width_cm
FROM t;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_orders AS
WITH p AS (
  SELECT order_id, customer_id, order_status,
         sqlpath_time(order_purchase_timestamp) AS order_purchase_timestamp,
         sqlpath_time(order_approved_at) AS order_approved_at,
         sqlpath_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
         sqlpath_time(order_delivered_customer_date) AS order_delivered_customer_date,
         sqlpath_time(order_estimated_delivery_date) AS order_estimated_delivery_date
  FROM raw_order_headers
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CASE WHEN order_purchase_timestamp IS NOT NULL THEN format_string('%04d-%02d',
            year(CAST(order_purchase_timestamp AS DATE)), month(CAST(order_purchase_timestamp AS DATE))) END
         AS purchase_month,
       coalesce(order_status = 'delivered', false) AS is_delivered,
       CAST(try_cast(order_delivered_customer_date - order_purchase_timestamp AS DECIMAL(20,6)) AS DOUBLE) / 86400.0 AS delivery_days,
       CAST(try_cast(order_estimated_delivery_date - order_purchase_timestamp AS DECIMAL(20,6)) AS DOUBLE) / 86400.0 AS estimated_delivery_days,
       CAST(try_cast(order_delivered_customer_date - order_estimated_delivery_date AS DECIMAL(20,6)) AS DOUBLE) / 86400.0 AS days_late,
       coalesce(order_status = 'delivered'
                AND order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late_delivery
FROM p;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_order_items AS
SELECT order_id, CAST(order_item_id AS INT) AS order_item_id, product_id, seller_id,
       sqlpath_time(shipping_limit_date) AS shipping_limit_date,
       sqlpath_money(price) AS price, sqlpath_money(freight_value) AS freight_value,
       CAST(sqlpath_money(price) + sqlpath_money(freight_value) AS DECIMAL(18,2)) AS line_revenue
FROM raw_order_items;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_payments AS
SELECT order_id, CAST(payment_sequential AS INT) AS payment_sequential, payment_type,
       coalesce(sqlpath_whole(payment_installments), 0) AS payment_installments,
       sqlpath_money(payment_value) AS payment_value
FROM raw_order_payments;

CREATE OR REPLACE TEMPORARY VIEW sqlpath_clean_reviews AS
SELECT review_id, order_id, sqlpath_whole(review_score) AS review_score,
       review_comment_title, review_comment_message,
       sqlpath_time(review_creation_date) AS review_creation_date,
       sqlpath_time(review_answer_timestamp) AS review_answer_timestamp,
       coalesce(sqlpath_strip(review_comment_message) <> '', false) AS has_review_comment
FROM raw_order_reviews;
