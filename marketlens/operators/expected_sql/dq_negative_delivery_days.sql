-- needs: fact_orders
SELECT 'orders' AS source_table, CAST(order_id AS VARCHAR) AS record_id, 'delivery_days' AS field_name, 'Negative Delivery Days' AS issue_type, 'Critical' AS severity, 'Customer delivery timestamp occurs before purchase timestamp.' AS issue_description
FROM fact_orders WHERE delivery_days < 0
