-- The first three markets of the completed deliveries in item order.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE')
SELECT CAST(row_number() OVER (ORDER BY first_item) AS INT) AS position, market
FROM (SELECT market, min(order_item_id) AS first_item FROM dv GROUP BY market)
ORDER BY first_item LIMIT 3
