-- Order and shipping dates of each distinct line, parsed from M/d/yyyy H:mm.
SELECT DISTINCT source_file, line_no, loaded_at,
       strptime(order_date_dateorders, '%m/%d/%Y %H:%M') AS order_date,
       strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') AS shipping_date
FROM order_lines
