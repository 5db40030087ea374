-- needs: clean_products
SELECT 'products' AS source_table, CAST(product_id AS VARCHAR) AS record_id, 'product_category_name' AS field_name, 'Missing Product Category' AS issue_type, 'Medium' AS severity, 'Product is missing a source category or English category translation.' AS issue_description
FROM clean_products
WHERE product_category_name IS NULL OR product_category_name_english = 'unknown'
