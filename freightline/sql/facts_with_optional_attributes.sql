-- Every fact with market, region and category when they exist.
SELECT f.*, l.market, l.order_region, p.category_name
FROM fact_orders f LEFT JOIN dim_location l ON f.location_id = l.location_id
LEFT JOIN dim_products p ON f.product_card_id = p.product_card_id
