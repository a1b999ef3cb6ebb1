-- The fact table after merging every first landing into the stored warehouse.
WITH firsts AS (SELECT source_file, min(loaded_at) AS loaded_at FROM order_lines GROUP BY source_file),
applied AS (SELECT DISTINCT ON (source_file, line_no, loaded_at) l.* FROM order_lines l JOIN firsts USING (source_file, loaded_at)),
latest AS (SELECT * FROM applied
           QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1),
geo AS (SELECT market, order_region, order_country, order_city, min((loaded_at, source_file, line_no)) AS first_seen
        FROM applied GROUP BY ALL),
fresh AS (SELECT * FROM geo g WHERE NOT EXISTS (
  SELECT 1 FROM dim_location d WHERE g.market IS NOT DISTINCT FROM d.market AND g.order_region IS NOT DISTINCT FROM d.order_region
     AND g.order_country IS NOT DISTINCT FROM d.order_country AND g.order_city IS NOT DISTINCT FROM d.order_city)),
loc AS (SELECT location_id, market, order_region, order_country, order_city FROM dim_location
        UNION ALL
        SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location) + row_number() OVER (ORDER BY first_seen),
               market, order_region, order_country, order_city FROM fresh),
new_facts AS (SELECT l.order_id, l.order_item_id, l.customer_id, l.product_card_id, CAST(loc.location_id AS BIGINT) AS location_id,
       strptime(l.order_date_dateorders, '%m/%d/%Y %H:%M') AS order_date,
       strptime(l.shipping_date_dateorders, '%m/%d/%Y %H:%M') AS shipping_date,
       l.shipping_mode, l.days_for_shipment_scheduled AS days_scheduled, l.days_for_shipping_real AS days_real,
       l.delivery_status, l.order_status, l.benefit_per_order, l.sales AS sales_amount,
       l.order_item_quantity AS order_quantity, l.late_delivery_risk FROM latest l LEFT JOIN loc ON l.market IS NOT DISTINCT FROM loc.market AND l.order_region IS NOT DISTINCT FROM loc.order_region
 AND l.order_country IS NOT DISTINCT FROM loc.order_country AND l.order_city IS NOT DISTINCT FROM loc.order_city)
SELECT * FROM (SELECT DISTINCT ON (order_item_id) * FROM fact_orders
               WHERE order_item_id NOT IN (SELECT order_item_id FROM latest))
UNION ALL SELECT * FROM new_facts
