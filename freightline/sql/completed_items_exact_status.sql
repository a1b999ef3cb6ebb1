-- Stored facts whose status is exactly COMPLETE.
SELECT * FROM fact_orders WHERE order_status = 'COMPLETE'
