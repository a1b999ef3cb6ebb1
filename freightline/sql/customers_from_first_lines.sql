-- Each customer's attributes from its first line.
SELECT customer_id, customer_fname AS f_name, customer_lname AS l_name, customer_segment AS segment,
       customer_city AS city, customer_state AS state, customer_country AS country
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at, source_file, line_no) = 1
