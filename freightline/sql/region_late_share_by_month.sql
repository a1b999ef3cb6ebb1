WITH monthly AS (
  SELECT order_region, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS items,
    count(*) FILTER (late_delivery_risk = 1) AS late_items
  FROM fact_orders JOIN dim_location USING (location_id)
  WHERE order_status = 'COMPLETE' AND order_region IS NOT NULL AND order_date IS NOT NULL
  GROUP BY ALL
)
SELECT m.*, m.late_items / m.items AS late_share, m.late_items / m.items - b.late_items / b.items AS change
FROM monthly m
LEFT JOIN monthly b ON b.order_region = m.order_region AND b.order_month = m.order_month - INTERVAL 1 MONTH
