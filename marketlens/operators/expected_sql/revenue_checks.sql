-- needs: metric_comparison
SELECT * FROM metric_comparison WHERE regexp_matches(metric, '(?i)revenue|variance|average_order_value')
