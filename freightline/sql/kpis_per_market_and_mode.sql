-- KPIs of completed deliveries for every market, per mode and for all modes.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE'),
g AS (
  SELECT market, shipping_mode, count(*) AS total_orders, count(*) FILTER (WHERE late_delivery_risk = 1) AS late_orders,
         avg(sales_amount) AS avg_sales, GROUPING(shipping_mode) AS all_modes
  FROM dv GROUP BY GROUPING SETS ((market, shipping_mode), (market)))
SELECT market, CASE WHEN all_modes = 1 THEN 'All' ELSE shipping_mode END AS shipping_mode, total_orders, late_orders,
       100.0 - 100.0 * late_orders / total_orders AS on_time_rate, avg_sales
FROM g WHERE all_modes = 1 OR shipping_mode IS NOT NULL
