-- Classification report of the rule 'late when scheduled in 1 or 2 days' on labelled analysis rows.
WITH av AS (
  SELECT f.order_item_id, f.days_scheduled, f.shipping_mode, f.benefit_per_order, f.late_delivery_risk,
         l.market, l.order_region, p.category_name
  FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
  JOIN dim_products p ON f.product_card_id = p.product_card_id),
p AS (SELECT late_delivery_risk AS label, CASE WHEN days_scheduled IN (1, 2) THEN 1 ELSE 0 END AS pred
      FROM av WHERE late_delivery_risk IS NOT NULL),
cls AS (
  SELECT c, count(*) FILTER (WHERE label = c AND pred = c) AS tp, count(*) FILTER (WHERE pred = c) AS predicted,
         count(*) FILTER (WHERE label = c) AS support
  FROM p, (VALUES (0), (1)) v(c) GROUP BY c),
m AS (
  SELECT c, support, coalesce(tp / nullif(predicted, 0), 0.0) AS precision, coalesce(tp / nullif(support, 0), 0.0) AS recall
  FROM cls WHERE support > 0 OR predicted > 0),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM m),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = pred) AS correct FROM p)
SELECT CAST(c AS VARCHAR) AS class, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', correct / n, correct / n, correct / n, n FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / (SELECT n FROM n), sum(recall * support) / (SELECT n FROM n),
                 sum(f1 * support) / (SELECT n FROM n), (SELECT n FROM n) FROM f
