-- needs: clean_orders, clean_customers
WITH dated AS (
  SELECT customer_unique_id, customer_zip_code_prefix, order_purchase_timestamp AS bought, order_id
  FROM clean_orders JOIN clean_customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
), moves AS (
  SELECT *, row_number() OVER w = 1 OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w AS moved
  FROM dated WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)
), runs AS (
  SELECT *, sum(CAST(moved AS INTEGER)) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id ROWS UNBOUNDED PRECEDING) AS version_no
  FROM moves
), versions AS (
  SELECT customer_unique_id, CAST(version_no AS BIGINT) AS version_no, min(customer_zip_code_prefix) AS zip_code_prefix,
         min(bought) AS valid_from, count(*) AS order_count
  FROM runs GROUP BY customer_unique_id, version_no
)
SELECT customer_unique_id, version_no, zip_code_prefix, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, order_count
FROM versions WINDOW w AS (PARTITION BY customer_unique_id ORDER BY version_no)
