-- needs: fact_orders, order_line_distance
WITH far AS (SELECT order_id, max(distance_km) AS km FROM order_line_distance GROUP BY order_id),
o AS (
  SELECT f.*, CASE WHEN km IS NULL THEN NULL WHEN km < 100 THEN '0-100' WHEN km < 500 THEN '100-500'
                   WHEN km < 1000 THEN '500-1000' WHEN km < 2000 THEN '1000-2000' ELSE '2000+' END AS band
  FROM fact_orders f LEFT JOIN far ON f.order_id = far.order_id
  WHERE f.is_delivered
)
SELECT band AS distance_band, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE is_late_delivery) AS DOUBLE) / nullif(count(*), 0) AS late_delivery_rate,
       avg(delivery_days) AS avg_delivery_days, avg(CAST(freight_total AS DOUBLE)) AS avg_freight_total
FROM o GROUP BY band
