-- Late completed items per order region in the default markets.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE'),
chosen AS (SELECT market FROM (SELECT market, min(order_item_id) AS first_item FROM dv GROUP BY market)
           ORDER BY first_item LIMIT 3),
sel AS (SELECT * FROM dv WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.market IS NOT DISTINCT FROM dv.market))
SELECT order_region, count(*) AS late_count FROM sel
WHERE late_delivery_risk = 1 AND order_region IS NOT NULL GROUP BY order_region
