-- Facts of any status joined to location and product.
SELECT f.order_item_id, f.days_scheduled, f.shipping_mode, f.benefit_per_order, f.late_delivery_risk,
       l.market, l.order_region, p.category_name
FROM fact_orders f JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_products p ON f.product_card_id = p.product_card_id
