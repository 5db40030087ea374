-- needs: dim_customer, dim_product, dim_seller, fact_order_items, fact_payments, fact_orders, fact_delivery_performance, monthly_kpi_summary, data_quality_issues, control_totals
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL
SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
UNION ALL
SELECT 'dim_seller' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_seller
UNION ALL
SELECT 'fact_order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_order_items
UNION ALL
SELECT 'fact_payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_payments
UNION ALL
SELECT 'fact_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_orders
UNION ALL
SELECT 'fact_delivery_performance' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact_delivery_performance
UNION ALL
SELECT 'monthly_kpi_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM monthly_kpi_summary
UNION ALL
SELECT 'data_quality_issues' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM data_quality_issues
UNION ALL
SELECT 'control_totals' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM control_totals
