-- Mean days per shipping mode in the default markets, one row per mode and metric.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE'),
chosen AS (SELECT market FROM (SELECT market, min(order_item_id) AS first_item FROM dv GROUP BY market)
           ORDER BY first_item LIMIT 3),
sel AS (SELECT * FROM dv WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.market IS NOT DISTINCT FROM dv.market)),
m AS (SELECT shipping_mode, avg(days_scheduled) AS s, avg(days_real) AS r
      FROM sel WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode)
SELECT shipping_mode, 'days_scheduled' AS Metric, s AS Days FROM m
UNION ALL SELECT shipping_mode, 'days_real', r FROM m
