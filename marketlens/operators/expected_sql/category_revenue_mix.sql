-- needs: fact_order_items
WITH g AS (
  SELECT product_category_label, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS line_revenue,
         CAST(count(*) AS BIGINT) AS line_count
  FROM fact_order_items GROUP BY product_category_label
)
SELECT product_category_label, line_revenue, line_count,
       CAST(line_revenue AS DOUBLE) / nullif(CAST(sum(line_revenue) OVER () AS DOUBLE), 0) AS revenue_share
FROM g
