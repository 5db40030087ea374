-- needs: fact_order_items
WITH g AS (
  SELECT product_category_label, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS line_revenue
  FROM fact_order_items GROUP BY product_category_label
)
SELECT product_category_label, line_revenue,
       CAST(row_number() OVER (ORDER BY line_revenue DESC, product_category_label ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g ORDER BY revenue_rank LIMIT 10
