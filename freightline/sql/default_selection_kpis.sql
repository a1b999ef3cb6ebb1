-- Dashboard KPIs over completed deliveries in the default markets, all modes.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE'),
chosen AS (SELECT market FROM (SELECT market, min(order_item_id) AS first_item FROM dv GROUP BY market)
           ORDER BY first_item LIMIT 3),
sel AS (SELECT * FROM dv WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.market IS NOT DISTINCT FROM dv.market))
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late_orders,
       CASE WHEN count(*) > 0 THEN 100.0 - 100.0 * count(*) FILTER (WHERE late_delivery_risk = 1) / count(*) ELSE 0.0 END
         AS on_time_rate,
       CASE WHEN count(*) > 0 THEN 100.0 - 100.0 * count(*) FILTER (WHERE late_delivery_risk = 1) / count(*) ELSE 0.0 END
         - 85.0 AS vs_target,
       avg(sales_amount) AS avg_sales
FROM sel
