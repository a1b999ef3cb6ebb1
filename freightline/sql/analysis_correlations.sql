-- Pearson correlations of scheduled days, mode code, market code and the late flag.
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
                   FROM (SELECT DISTINCT category_name AS v FROM av WHERE category_name IS NOT NULL)),
coded AS (
  SELECT CAST(av.days_scheduled AS DOUBLE) AS days_scheduled, CAST(coalesce(m.code, -1) AS DOUBLE) AS shipping_mode_code,
         CAST(coalesce(k.code, -1) AS DOUBLE) AS market_code, CAST(av.late_delivery_risk AS DOUBLE) AS late_delivery_risk
  FROM av LEFT JOIN mode_codes m ON av.shipping_mode = m.v LEFT JOIN market_codes k ON av.market = k.v),
long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM coded)
  UNPIVOT INCLUDE NULLS (value FOR col IN (days_scheduled, shipping_mode_code, market_code, late_delivery_risk)))
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN count(a.value * b.value) < 2 OR var_pop(a.value) FILTER (WHERE b.value IS NOT NULL) = 0
                 OR var_pop(b.value) FILTER (WHERE a.value IS NOT NULL) = 0 THEN NULL
            ELSE corr(a.value, b.value) END AS corr
FROM long a JOIN long b USING (rid)
GROUP BY a.col, b.col
