-- needs: fact_orders
SELECT 'orders' AS source_table, CAST(order_id AS VARCHAR) AS record_id, 'order_delivered_customer_date' AS field_name, 'Delivered Order Missing Delivery Date' AS issue_type, 'High' AS severity, 'Order status is delivered but customer delivery timestamp is missing.' AS issue_description
FROM fact_orders WHERE is_delivered AND order_delivered_customer_date IS NULL
