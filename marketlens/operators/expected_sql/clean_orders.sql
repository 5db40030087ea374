WITH p AS (
  SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
         CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
  FROM order_headers
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS purchase_month,
       coalesce(order_status = 'delivered', false) AS is_delivered,
       (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0 AS delivery_days,
       (epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp)) / 86400.0 AS estimated_delivery_days,
       (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400.0 AS days_late,
       coalesce(order_status = 'delivered'
                AND epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date) > 0, false)
         AS is_late_delivery
FROM p
