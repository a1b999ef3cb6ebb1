-- Columns of the four star-schema tables in declared order.
SELECT table_name, CAST(position AS INT) AS position, column_name, data_type FROM (VALUES
  ('dim_customers', 1, 'customer_id', 'bigint'),
  ('dim_customers', 2, 'f_name', 'string'),
  ('dim_customers', 3, 'l_name', 'string'),
  ('dim_customers', 4, 'segment', 'string'),
  ('dim_customers', 5, 'city', 'string'),
  ('dim_customers', 6, 'state', 'string'),
  ('dim_customers', 7, 'country', 'string'),
  ('dim_products', 1, 'product_card_id', 'bigint'),
  ('dim_products', 2, 'product_name', 'string'),
  ('dim_products', 3, 'category_name', 'string'),
  ('dim_products', 4, 'department_name', 'string'),
  ('dim_products', 5, 'product_price', 'double'),
  ('dim_location', 1, 'location_id', 'bigint'),
  ('dim_location', 2, 'market', 'string'),
  ('dim_location', 3, 'order_region', 'string'),
  ('dim_location', 4, 'order_country', 'string'),
  ('dim_location', 5, 'order_city', 'string'),
  ('fact_orders', 1, 'order_id', 'bigint'),
  ('fact_orders', 2, 'order_item_id', 'bigint'),
  ('fact_orders', 3, 'customer_id', 'bigint'),
  ('fact_orders', 4, 'product_card_id', 'bigint'),
  ('fact_orders', 5, 'location_id', 'bigint'),
  ('fact_orders', 6, 'order_date', 'timestamp_ntz'),
  ('fact_orders', 7, 'shipping_date', 'timestamp_ntz'),
  ('fact_orders', 8, 'shipping_mode', 'string'),
  ('fact_orders', 9, 'days_scheduled', 'int'),
  ('fact_orders', 10, 'days_real', 'int'),
  ('fact_orders', 11, 'delivery_status', 'string'),
  ('fact_orders', 12, 'order_status', 'string'),
  ('fact_orders', 13, 'benefit_per_order', 'double'),
  ('fact_orders', 14, 'sales_amount', 'double'),
  ('fact_orders', 15, 'order_quantity', 'int'),
  ('fact_orders', 16, 'late_delivery_risk', 'int')
) t(table_name, position, column_name, data_type)
