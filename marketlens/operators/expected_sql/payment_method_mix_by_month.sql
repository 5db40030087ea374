-- needs: fact_payments
WITH g AS (
  SELECT purchase_month, payment_type, CAST(count(*) AS BIGINT) AS payment_count,
         CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value, avg(payment_installments) AS avg_installments
  FROM fact_payments GROUP BY purchase_month, payment_type
)
SELECT purchase_month, payment_type, payment_count, payment_value,
       CAST(payment_value AS DOUBLE) / nullif(CAST(sum(payment_value) OVER (PARTITION BY purchase_month) AS DOUBLE), 0) AS value_share,
       avg_installments
FROM g
