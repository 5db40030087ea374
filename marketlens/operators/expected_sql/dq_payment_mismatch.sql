-- needs: fact_orders
SELECT 'orders' AS source_table, CAST(order_id AS VARCHAR) AS record_id, 'payment_order_variance' AS field_name, 'Payment Does Not Reconcile To Order Total' AS issue_type, 'High' AS severity, 'Payment total differs from item price plus freight total beyond tolerance.' AS issue_description
FROM fact_orders WHERE has_payment_variance_flag
