-- needs: clean_geolocation
WITH g AS (
  SELECT count(*) - 1 AS extra FROM clean_geolocation
  GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
), n AS (SELECT CAST(coalesce(sum(extra), 0) AS BIGINT) AS n FROM g)
SELECT 'geolocation' AS source_table, 'table_summary' AS record_id, 'all_columns' AS field_name,
       'Duplicate Geolocation Rows' AS issue_type, 'Low' AS severity,
       'Geolocation table contains ' || CAST(n AS VARCHAR) || ' duplicate rows; this table should be aggregated before joins.' AS issue_description
FROM n WHERE n > 0
