-- Distinct delivery geographies, nulls equal.
SELECT DISTINCT market, order_region, order_country, order_city FROM order_lines
