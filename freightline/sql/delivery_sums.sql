SELECT market, order_region, shipping_mode, min(order_item_id) AS first_item, count(*) AS items,
  count(*) FILTER (late_delivery_risk = 1) AS late_items,
  coalesce(sum(sales_amount), 0) AS sales, count(sales_amount) AS sales_items,
  CAST(coalesce(sum(days_scheduled), 0) AS BIGINT) AS scheduled_days, count(days_scheduled) AS scheduled_items,
  CAST(coalesce(sum(days_real), 0) AS BIGINT) AS real_days, count(days_real) AS real_items,
  coalesce(sum(sales_amount) FILTER (late_delivery_risk IS NOT NULL), 0) AS rated_sales,
  coalesce(sum(sales_amount * late_delivery_risk), 0) AS late_sales
FROM fact_orders JOIN dim_location USING (location_id)
WHERE order_status = 'COMPLETE'
GROUP BY market, order_region, shipping_mode
