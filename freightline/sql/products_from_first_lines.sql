-- Each product's name, category, department and price from its first line.
SELECT product_card_id, product_name, category_name, department_name, product_price
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY product_card_id ORDER BY loaded_at, source_file, line_no) = 1
