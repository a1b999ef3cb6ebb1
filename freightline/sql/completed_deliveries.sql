-- Completed stored items joined to their location.
WITH dv AS (
  SELECT f.order_item_id, f.order_id, f.days_real, f.days_scheduled, f.late_delivery_risk, f.sales_amount,
         f.shipping_mode, f.order_status, l.market, l.order_region
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  WHERE f.order_status = 'COMPLETE')
SELECT * FROM dv
