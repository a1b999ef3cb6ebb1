-- The late flag as stored and the training label with a missing flag as 0.
SELECT order_item_id, late_delivery_risk, CAST(coalesce(late_delivery_risk, 0) AS INT) AS label FROM fact_orders
