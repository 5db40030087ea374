-- needs: fact_orders
WITH g AS (
  SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
         CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue
  FROM fact_orders GROUP BY customer_state
)
SELECT customer_state, order_count, total_revenue,
       CAST(row_number() OVER (ORDER BY order_count DESC, customer_state ASC NULLS LAST) AS INTEGER) AS state_rank
FROM g ORDER BY state_rank LIMIT 10
