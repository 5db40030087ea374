-- needs: clean_orders
SELECT purchase_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE is_delivered) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders
FROM clean_orders GROUP BY purchase_date
