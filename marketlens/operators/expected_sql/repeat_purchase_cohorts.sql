-- needs: fact_orders
WITH t AS (
  SELECT customer_unique_id, order_purchase_timestamp AS ts,
         dense_rank() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS rk
  FROM fact_orders WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), p AS (
  SELECT customer_unique_id, min(ts) AS first_ts, min(CASE WHEN rk = 2 THEN ts END) AS second_ts
  FROM t GROUP BY customer_unique_id
)
SELECT strftime(CAST(first_ts AS DATE), '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE (epoch(second_ts) - epoch(first_ts)) / 86400.0 <= 30) AS BIGINT) AS repeat_within_30d,
       CAST(count(*) FILTER (WHERE (epoch(second_ts) - epoch(first_ts)) / 86400.0 <= 90) AS BIGINT) AS repeat_within_90d,
       CAST(count(*) FILTER (WHERE (epoch(second_ts) - epoch(first_ts)) / 86400.0 <= 180) AS BIGINT) AS repeat_within_180d
FROM p GROUP BY 1
