-- Each distinct line with the id of its geography, nulls matching nulls.
WITH firsts AS (
  SELECT market, order_region, order_country, order_city, min((loaded_at, source_file, line_no)) AS first_seen
  FROM order_lines GROUP BY ALL),
loc AS (SELECT row_number() OVER (ORDER BY first_seen) AS location_id, * FROM firsts),
dl AS (SELECT DISTINCT source_file, line_no, loaded_at, order_item_id, market, order_region, order_country, order_city
       FROM order_lines)
SELECT dl.source_file, dl.line_no, dl.loaded_at, dl.order_item_id, CAST(loc.location_id AS BIGINT) AS location_id
FROM dl LEFT JOIN loc
  ON dl.market IS NOT DISTINCT FROM loc.market AND dl.order_region IS NOT DISTINCT FROM loc.order_region
 AND dl.order_country IS NOT DISTINCT FROM loc.order_country AND dl.order_city IS NOT DISTINCT FROM loc.order_city
