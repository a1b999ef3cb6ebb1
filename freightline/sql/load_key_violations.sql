-- Keys of a load of all lines that repeat in it or are already stored.
SELECT 'fact_orders' AS table_name, order_item_id AS key_value, 'repeated' AS reason, count(*) AS occurrences
FROM order_lines GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', customer_id, 'stored', count(*) FROM order_lines
WHERE customer_id IN (SELECT customer_id FROM dim_customers) GROUP BY customer_id
UNION ALL
SELECT 'dim_products', product_card_id, 'stored', count(*) FROM order_lines
WHERE product_card_id IN (SELECT product_card_id FROM dim_products) GROUP BY product_card_id
UNION ALL
SELECT 'fact_orders', order_item_id, 'stored', count(*) FROM order_lines
WHERE order_item_id IN (SELECT order_item_id FROM fact_orders) GROUP BY order_item_id
