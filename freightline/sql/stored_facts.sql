-- Stored facts with their 16 columns.
SELECT * FROM fact_orders
