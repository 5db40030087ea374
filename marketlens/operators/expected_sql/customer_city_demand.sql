-- needs: fact_orders, clean_customers, clean_geolocation
WITH places AS (
  SELECT customer_state AS state, customer_city AS name FROM clean_customers
  UNION ALL SELECT geolocation_state, geolocation_city FROM clean_geolocation
), spelled AS (
  SELECT state, strip_accents(name) AS folded, name, count(*) AS uses FROM places WHERE name IS NOT NULL GROUP BY ALL
), named AS (
  SELECT state, folded, first(name ORDER BY uses DESC, name) AS city FROM spelled GROUP BY state, folded
), demand AS (
  SELECT customer_state, strip_accents(customer_city) AS folded, count(*) AS order_count,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT customer_city) AS spelling_count
  FROM fact_orders GROUP BY ALL
)
SELECT customer_state, city, order_count, total_revenue, spelling_count
FROM demand LEFT JOIN named ON customer_state IS NOT DISTINCT FROM state AND demand.folded = named.folded
