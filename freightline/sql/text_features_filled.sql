-- Mode, market and category of every fact, missing ones as 'Unknown'.
WITH sv AS (
  SELECT f.*, l.market, l.order_region, p.category_name
  FROM fact_orders f LEFT JOIN dim_location l ON f.location_id = l.location_id
  LEFT JOIN dim_products p ON f.product_card_id = p.product_card_id)
SELECT order_item_id, coalesce(shipping_mode, 'Unknown') AS shipping_mode, coalesce(market, 'Unknown') AS market,
       coalesce(category_name, 'Unknown') AS category_name
FROM sv
