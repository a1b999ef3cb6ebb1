-- Sorted-rank codes of the filled mode, market and category of every fact.
WITH sv AS (
  SELECT f.*, l.market, l.order_region, p.category_name
  FROM fact_orders f LEFT JOIN dim_location l ON f.location_id = l.location_id
  LEFT JOIN dim_products p ON f.product_card_id = p.product_card_id),
filled AS (SELECT order_item_id, coalesce(shipping_mode, 'Unknown') AS shipping_mode,
                  coalesce(market, 'Unknown') AS market, coalesce(category_name, 'Unknown') AS category_name FROM sv),
mode_codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
               FROM (SELECT DISTINCT shipping_mode AS v FROM filled WHERE shipping_mode IS NOT NULL)),
market_codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
                 FROM (SELECT DISTINCT market AS v FROM filled WHERE market IS NOT NULL)),
category_codes AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code
                   FROM (SELECT DISTINCT category_name AS v FROM filled WHERE category_name IS NOT NULL))
SELECT f.order_item_id, CAST(m.code AS INT) AS shipping_mode_code, CAST(k.code AS INT) AS market_code,
       CAST(c.code AS INT) AS category_code
FROM filled f JOIN mode_codes m ON f.shipping_mode = m.v JOIN market_codes k ON f.market = k.v
JOIN category_codes c ON f.category_name = c.v
