-- The whole latest line of each order item: latest landing, then source file, then line number.
SELECT source_file, line_no, loaded_at, order_id, order_item_id, customer_id, customer_fname, customer_lname,
       customer_segment, customer_city, customer_state, customer_country, product_card_id, product_name,
       category_name, department_name, product_price, market, order_region, order_country, order_city,
       order_date_dateorders, shipping_date_dateorders, shipping_mode, days_for_shipment_scheduled,
       days_for_shipping_real, delivery_status, order_status, benefit_per_order, sales, order_item_quantity,
       late_delivery_risk
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
