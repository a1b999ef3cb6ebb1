-- Rows and columns of the four exported warehouse tables.
SELECT 'Dim_Customers' AS table_name, count(*) AS rows, 7 AS columns FROM dim_customers
UNION ALL SELECT 'Dim_Products', count(*), 5 FROM dim_products
UNION ALL SELECT 'Dim_Location', count(*), 5 FROM dim_location
UNION ALL SELECT 'Fact_Shipments', count(*), 16 FROM fact_orders
