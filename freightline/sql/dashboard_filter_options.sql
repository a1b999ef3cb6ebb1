-- Markets and shipping modes of the completed deliveries in order of first appearance.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE')
SELECT 'market' AS field, market AS value, CAST(row_number() OVER (ORDER BY first_item) AS INT) AS position
FROM (SELECT market, min(order_item_id) AS first_item FROM dv GROUP BY market)
UNION ALL
SELECT 'shipping_mode', shipping_mode, CAST(row_number() OVER (ORDER BY first_item) AS INT)
FROM (SELECT shipping_mode, min(order_item_id) AS first_item FROM dv GROUP BY shipping_mode)
