-- Row count and balanced weight n / (k * rows) of each training label.
WITH c AS (SELECT CAST(coalesce(late_delivery_risk, 0) AS INT) AS label, count(*) AS rows FROM fact_orders GROUP BY 1)
SELECT label, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
