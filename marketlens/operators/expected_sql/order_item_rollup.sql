-- needs: fact_order_items
SELECT order_id,
       CAST(sum(price) AS DECIMAL(28,2)) AS item_price_total,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight_total,
       CAST(sum(line_revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(order_item_id) AS BIGINT) AS order_item_count,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_product_count,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS unique_seller_count,
       CAST(count(*) FILTER (WHERE missing_product_category_flag) AS BIGINT) AS missing_product_category_count
FROM fact_order_items GROUP BY order_id
