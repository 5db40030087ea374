-- needs: fact_order_items
SELECT purchase_month, product_category_label, CAST(sum(line_revenue) AS DECIMAL(38,2)) AS line_revenue,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_order_items GROUP BY purchase_month, product_category_label
