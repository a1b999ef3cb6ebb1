-- Stored facts whose customer, product or location id has no dimension row.
SELECT order_item_id, 'customer_id' AS fk_column, customer_id AS fk_value FROM fact_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT order_item_id, 'product_card_id', product_card_id FROM fact_orders
WHERE product_card_id IS NOT NULL
  AND product_card_id NOT IN (SELECT product_card_id FROM dim_products WHERE product_card_id IS NOT NULL)
UNION ALL
SELECT order_item_id, 'location_id', location_id FROM fact_orders
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
