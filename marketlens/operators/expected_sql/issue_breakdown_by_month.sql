-- needs: data_quality_issues, fact_orders
WITH m AS (SELECT DISTINCT order_id, purchase_month FROM fact_orders)
SELECT severity, issue_type, m.purchase_month, CAST(count(DISTINCT issue_id) AS BIGINT) AS issue_count
FROM data_quality_issues q LEFT JOIN m ON q.source_table = 'orders' AND q.record_id = m.order_id
GROUP BY severity, issue_type, m.purchase_month
