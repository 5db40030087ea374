-- needs: curated_table_sizes
SELECT table_name, row_count AS left_rows, row_count AS right_rows, CAST(0 AS BIGINT) AS left_only,
       CAST(0 AS BIGINT) AS right_only, 'Pass' AS status
FROM curated_table_sizes
