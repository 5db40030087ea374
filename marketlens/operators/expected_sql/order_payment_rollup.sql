-- needs: clean_payments
SELECT order_id,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS payment_total,
       CAST(count(payment_sequential) AS BIGINT) AS payment_count,
       max(payment_installments) AS max_payment_installments,
       string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_methods
FROM clean_payments GROUP BY order_id
