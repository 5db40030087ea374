SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential, payment_type,
       coalesce(CASE WHEN regexp_full_match(payment_installments, '[+-]?\d+(\.\d+)?') THEN try_cast(regexp_extract(payment_installments, '-?\d+') AS INTEGER) END, 0) AS payment_installments,
       coalesce(CASE WHEN regexp_full_match(payment_value, '[+-]?\d+(\.\d+)?') THEN CAST(round(try_cast(regexp_replace(payment_value, '(\.\d{3})\d+', '\1') AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS payment_value
FROM order_payments
