-- Sales and sales-weighted late rate per market and per region in the default markets.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE'),
chosen AS (SELECT market FROM (SELECT market, min(order_item_id) AS first_item FROM dv GROUP BY market)
           ORDER BY first_item LIMIT 3),
sel AS (SELECT * FROM dv WHERE EXISTS (SELECT 1 FROM chosen c WHERE c.market IS NOT DISTINCT FROM dv.market)),
s AS (SELECT * FROM sel WHERE market IS NOT NULL AND order_region IS NOT NULL)
SELECT CASE WHEN GROUPING(order_region) = 0 THEN 'region' ELSE 'market' END AS level, market, order_region,
       sum(sales_amount) AS sales,
       sum(sales_amount * late_delivery_risk) FILTER (WHERE sales_amount IS NOT NULL AND late_delivery_risk IS NOT NULL)
         / nullif(sum(sales_amount) FILTER (WHERE sales_amount IS NOT NULL AND late_delivery_risk IS NOT NULL), 0) AS risk
FROM s GROUP BY GROUPING SETS ((market, order_region), (market))
