SELECT customer_id, count(DISTINCT order_id) AS orders, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date, sum(sales_amount) AS total_sales
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
