-- Geographies on the lines missing from the stored location table, numbered after its largest id.
WITH firsts AS (
  SELECT market, order_region, order_country, order_city, min((loaded_at, source_file, line_no)) AS first_seen
  FROM order_lines GROUP BY ALL),
fresh AS (
  SELECT * FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM dim_location d
    WHERE f.market IS NOT DISTINCT FROM d.market AND f.order_region IS NOT DISTINCT FROM d.order_region
      AND f.order_country IS NOT DISTINCT FROM d.order_country AND f.order_city IS NOT DISTINCT FROM d.order_city))
SELECT CAST((SELECT coalesce(max(location_id), 0) FROM dim_location) + row_number() OVER (ORDER BY first_seen) AS BIGINT)
         AS location_id,
       market, order_region, order_country, order_city
FROM fresh
