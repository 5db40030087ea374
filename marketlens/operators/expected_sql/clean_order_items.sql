SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
       CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
       coalesce(CASE WHEN regexp_full_match(price, '[+-]?\d+(\.\d+)?') THEN CAST(round(try_cast(regexp_replace(price, '(\.\d{3})\d+', '\1') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS price,
       coalesce(CASE WHEN regexp_full_match(freight_value, '[+-]?\d+(\.\d+)?') THEN CAST(round(try_cast(regexp_replace(freight_value, '(\.\d{3})\d+', '\1') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS freight_value,
       CAST(coalesce(CASE WHEN regexp_full_match(price, '[+-]?\d+(\.\d+)?') THEN CAST(round(try_cast(regexp_replace(price, '(\.\d{3})\d+', '\1') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) + coalesce(CASE WHEN regexp_full_match(freight_value, '[+-]?\d+(\.\d+)?') THEN CAST(round(try_cast(regexp_replace(freight_value, '(\.\d{3})\d+', '\1') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS line_revenue
FROM order_items
