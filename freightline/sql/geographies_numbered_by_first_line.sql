-- Distinct geographies numbered 1..N in order of first appearance.
WITH firsts AS (
  SELECT market, order_region, order_country, order_city,
         min((loaded_at, source_file, line_no)) AS first_seen
  FROM order_lines GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS location_id,
       market, order_region, order_country, order_city
FROM firsts
