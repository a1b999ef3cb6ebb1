-- Labelled analysis rows split by the first 32 bits of md5('42:' || order_item_id).
WITH av AS (
  SELECT f.order_item_id, f.days_scheduled, f.shipping_mode, f.benefit_per_order, f.late_delivery_risk,
         l.market, l.order_region, p.category_name
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_products p ON f.product_card_id = p.product_card_id)
SELECT order_item_id,
       CASE WHEN substr(md5('42:' || CAST(order_item_id AS VARCHAR)), 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS split
FROM av WHERE late_delivery_risk IS NOT NULL
