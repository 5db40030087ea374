-- needs: rule_violations
WITH r(issue_type, severity) AS (VALUES
  ('Missing Product Category', 'Medium'),
  ('Delivered Order Missing Delivery Date', 'High'),
  ('Negative Delivery Days', 'Critical'),
  ('Payment Does Not Reconcile To Order Total', 'High'),
  ('Order Missing Item Detail', 'High'),
  ('Duplicate Geolocation Rows', 'Low')
), c AS (SELECT issue_type, count(*) AS n FROM rule_violations GROUP BY issue_type)
SELECT r.issue_type, r.severity, CAST(coalesce(c.n, 0) AS BIGINT) AS issue_count
FROM r LEFT JOIN c ON r.issue_type = c.issue_type
