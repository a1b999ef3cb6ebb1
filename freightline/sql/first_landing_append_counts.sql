-- Rows the first landing adds to the stored warehouse when stored keys are skipped.
WITH first AS (SELECT source_file, loaded_at FROM order_lines ORDER BY loaded_at, source_file LIMIT 1),
lines AS (SELECT DISTINCT ON (source_file, line_no, loaded_at) o.* FROM order_lines o JOIN first USING (source_file, loaded_at))
SELECT 'dim_customers' AS table_name, count(DISTINCT coalesce(customer_id, -1)) AS rows_added FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = l.customer_id)
UNION ALL
SELECT 'dim_products', count(DISTINCT coalesce(product_card_id, -1)) FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_card_id = l.product_card_id)
UNION ALL
SELECT 'dim_location', count(*) FROM (SELECT DISTINCT market, order_region, order_country, order_city FROM lines) g
WHERE NOT EXISTS (
  SELECT 1 FROM dim_location d WHERE g.market IS NOT DISTINCT FROM d.market AND g.order_region IS NOT DISTINCT FROM d.order_region
     AND g.order_country IS NOT DISTINCT FROM d.order_country AND g.order_city IS NOT DISTINCT FROM d.order_city)
UNION ALL
SELECT 'fact_orders', count(*) FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM fact_orders f WHERE f.order_item_id = l.order_item_id)
