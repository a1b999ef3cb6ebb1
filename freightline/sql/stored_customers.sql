-- The stored customer dimension.
SELECT * FROM dim_customers
