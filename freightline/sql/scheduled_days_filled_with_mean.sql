-- Scheduled days of every fact as a double, missing ones as the global mean.
SELECT order_item_id, coalesce(CAST(days_scheduled AS DOUBLE), (SELECT avg(days_scheduled) FROM fact_orders))
         AS days_scheduled
FROM fact_orders
