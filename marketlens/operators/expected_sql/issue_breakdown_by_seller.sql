-- needs: data_quality_issues, fact_order_items
WITH l AS (
  SELECT DISTINCT 'orders' AS t, order_id AS rid, seller_id FROM fact_order_items
  UNION
  SELECT DISTINCT 'products', product_id, seller_id FROM fact_order_items WHERE product_id IS NOT NULL
)
SELECT issue_type, l.seller_id, CAST(count(DISTINCT issue_id) AS BIGINT) AS issue_count
FROM data_quality_issues q LEFT JOIN l ON q.source_table = l.t AND q.record_id = l.rid
GROUP BY issue_type, l.seller_id
