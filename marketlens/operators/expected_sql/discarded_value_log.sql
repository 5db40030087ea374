WITH times AS (
  UNPIVOT (SELECT 'order_headers' AS source_table, order_id AS record_id, CAST(NULL AS VARCHAR) AS record_part,
                  order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                  order_delivered_customer_date, order_estimated_delivery_date FROM order_headers)
  ON order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
     order_estimated_delivery_date INTO NAME field_name VALUE raw_value
  UNION ALL
  SELECT 'order_items', order_id, CAST(order_item_id AS VARCHAR), 'shipping_limit_date', shipping_limit_date FROM order_items
  UNION ALL
  UNPIVOT (SELECT 'order_reviews' AS source_table, review_id AS record_id, order_id AS record_part,
                  review_creation_date, review_answer_timestamp FROM order_reviews)
  ON review_creation_date, review_answer_timestamp INTO NAME field_name VALUE raw_value
), numbers AS (
  UNPIVOT (SELECT 'order_items' AS source_table, order_id AS record_id, CAST(order_item_id AS VARCHAR) AS record_part,
                  price, freight_value FROM order_items)
  ON price, freight_value INTO NAME field_name VALUE raw_value
  UNION ALL
  UNPIVOT (SELECT 'order_payments' AS source_table, order_id AS record_id, CAST(payment_sequential AS VARCHAR) AS record_part,
                  payment_installments, payment_value FROM order_payments)
  ON payment_installments, payment_value INTO NAME field_name VALUE raw_value
  UNION ALL
  SELECT 'order_reviews', review_id, order_id, 'review_score', review_score FROM order_reviews
)
SELECT source_table, record_id, record_part, field_name, raw_value FROM times
WHERE raw_value IS NOT NULL AND (NOT regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d')
                                 OR try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NULL)
UNION ALL
SELECT source_table, record_id, record_part, field_name, raw_value FROM numbers
WHERE raw_value IS NOT NULL AND NOT regexp_full_match(raw_value, '[+-]?\d+(\.\d+)?')
