WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), joined AS (
  SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY customer_id
), cohorts AS (
  SELECT cohort_month, count(*) AS cohort_size FROM joined GROUP BY cohort_month
), calendar AS (
  SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
    cohort_month, (SELECT max(order_month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS order_month
  FROM cohorts
)
SELECT cohort_month, c.order_month,
  CAST(date_diff('month', cohort_month, c.order_month) AS INTEGER) AS months_since, cohort_size,
  count(a.customer_id) AS active_customers, count(a.customer_id) / cohort_size AS retention
FROM calendar c
LEFT JOIN (SELECT * FROM active JOIN joined USING (customer_id)) a USING (cohort_month, order_month)
GROUP BY cohort_month, c.order_month, cohort_size
