-- needs: fact_orders
SELECT 'orders' AS source_table, CAST(order_id AS VARCHAR) AS record_id, 'order_item_count' AS field_name, 'Order Missing Item Detail' AS issue_type, 'High' AS severity, 'Order exists without matching order item rows.' AS issue_description
FROM fact_orders WHERE order_item_count = 0
