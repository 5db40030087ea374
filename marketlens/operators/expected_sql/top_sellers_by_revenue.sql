-- needs: fact_order_items
WITH g AS (
  SELECT seller_id, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS line_revenue, CAST(count(*) AS BIGINT) AS line_count
  FROM fact_order_items GROUP BY seller_id
)
SELECT seller_id, line_revenue, line_count,
       CAST(row_number() OVER (ORDER BY line_revenue DESC, seller_id ASC NULLS LAST) AS INTEGER) AS seller_rank
FROM g ORDER BY seller_rank LIMIT 10
