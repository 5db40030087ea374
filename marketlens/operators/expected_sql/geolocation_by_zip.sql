-- needs: clean_geolocation
WITH pts AS (
  SELECT geolocation_zip_code_prefix AS p, count(*) AS point_count, avg(geolocation_lat) AS lat,
         avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM clean_geolocation
        WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)
  GROUP BY geolocation_zip_code_prefix
), names AS (
  SELECT geolocation_zip_code_prefix AS p, geolocation_city AS city, geolocation_state AS state, count(*) AS n
  FROM clean_geolocation GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS rk,
         sum(n) OVER (PARTITION BY p) AS row_count
  FROM names
)
SELECT r.p AS zip_code_prefix, pts.lat, pts.lng, CAST(coalesce(pts.point_count, 0) AS BIGINT) AS point_count,
       CAST(r.row_count AS BIGINT) AS row_count, r.city, r.state
FROM ranked r LEFT JOIN pts ON r.p IS NOT DISTINCT FROM pts.p
WHERE r.rk = 1
