-- Fact rows of the first landing loaded into an empty warehouse.
WITH first AS (SELECT source_file, loaded_at FROM order_lines ORDER BY loaded_at, source_file LIMIT 1),
lines AS (SELECT DISTINCT ON (source_file, line_no, loaded_at) o.* FROM order_lines o JOIN first USING (source_file, loaded_at)),
geo AS (SELECT market, order_region, order_country, order_city, min((loaded_at, source_file, line_no)) AS first_seen
        FROM lines GROUP BY ALL),
loc AS (SELECT row_number() OVER (ORDER BY first_seen) AS location_id, * FROM geo)
SELECT l.order_id, l.order_item_id, l.customer_id, l.product_card_id, CAST(loc.location_id AS BIGINT) AS location_id,
       strptime(l.order_date_dateorders, '%m/%d/%Y %H:%M') AS order_date,
       strptime(l.shipping_date_dateorders, '%m/%d/%Y %H:%M') AS shipping_date,
       l.shipping_mode, l.days_for_shipment_scheduled AS days_scheduled, l.days_for_shipping_real AS days_real,
       l.delivery_status, l.order_status, l.benefit_per_order, l.sales AS sales_amount,
       l.order_item_quantity AS order_quantity, l.late_delivery_risk
FROM lines l LEFT JOIN loc ON l.market IS NOT DISTINCT FROM loc.market AND l.order_region IS NOT DISTINCT FROM loc.order_region
 AND l.order_country IS NOT DISTINCT FROM loc.order_country AND l.order_city IS NOT DISTINCT FROM loc.order_city
