-- Customers and products with more than one distinct attribute set on the lines.
SELECT 'customer' AS dimension, customer_id AS key_value, count(*) AS versions
FROM (SELECT DISTINCT customer_id, customer_fname, customer_lname, customer_segment, customer_city, customer_state,
                      customer_country FROM order_lines WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_card_id, count(*)
FROM (SELECT DISTINCT product_card_id, product_name, category_name, department_name, product_price
      FROM order_lines WHERE product_card_id IS NOT NULL)
GROUP BY product_card_id HAVING count(*) > 1
