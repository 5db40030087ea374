-- needs: data_quality_issues, fact_order_items, clean_products
WITH l AS (
  SELECT DISTINCT 'orders' AS t, order_id AS rid, product_category_label FROM fact_order_items
  UNION
  SELECT 'products', product_id, product_category_label FROM clean_products
)
SELECT issue_type, l.product_category_label, CAST(count(DISTINCT issue_id) AS BIGINT) AS issue_count
FROM data_quality_issues q LEFT JOIN l ON q.source_table = l.t AND q.record_id = l.rid
GROUP BY issue_type, l.product_category_label
