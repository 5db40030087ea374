-- needs: fact_order_items
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(sum(line_revenue) AS DECIMAL(38,2)) AS line_revenue,
       avg(CAST(freight_value AS DOUBLE)) AS avg_freight
FROM fact_order_items GROUP BY seller_state, customer_state
