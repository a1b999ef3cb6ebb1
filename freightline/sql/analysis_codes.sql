-- Sorted-rank codes of mode, market and category over the analysis rows, -1 for null.
WITH av AS (
  SELECT f.order_item_id, f.days_scheduled, f.shipping_mode, f.benefit_per_order, f.late_delivery_risk,
         l.market, l.order_region, p.category_name
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_products p ON f.product_card_id = p.product_card_id),
mode_codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
               FROM (SELECT DISTINCT shipping_mode AS v FROM av WHERE shipping_mode IS NOT NULL)),
market_codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
                 FROM (SELECT DISTINCT market AS v FROM av WHERE market IS NOT NULL)),
category_codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
                   FROM (SELECT DISTINCT category_name AS v FROM av WHERE category_name IS NOT NULL))
SELECT av.order_item_id, CAST(coalesce(m.code, -1) AS INT) AS shipping_mode_code,
       CAST(coalesce(k.code, -1) AS INT) AS market_code, CAST(coalesce(c.code, -1) AS INT) AS category_code
FROM av LEFT JOIN mode_codes m ON av.shipping_mode = m.v LEFT JOIN market_codes k ON av.market = k.v
LEFT JOIN category_codes c ON av.category_name = c.v
