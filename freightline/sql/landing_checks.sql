-- Per landing: lines, distinct lines and the checks a load needs.
WITH dl AS (SELECT DISTINCT ON (source_file, line_no, loaded_at) * FROM order_lines),
raw AS (SELECT source_file, loaded_at, count(*) AS lines FROM order_lines GROUP BY ALL),
per_line AS (
  SELECT source_file, loaded_at, count(*) AS distinct_lines,
         count(*) FILTER (WHERE order_date_dateorders IS NULL OR shipping_date_dateorders IS NULL) AS null_dates,
         count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN ('COMPLETE', 'PENDING_PAYMENT',
           'PROCESSING', 'PENDING', 'CLOSED', 'ON_HOLD', 'CANCELED', 'SUSPECTED_FRAUD', 'PAYMENT_REVIEW')) AS odd_status
  FROM dl GROUP BY ALL),
items AS (
  SELECT source_file, loaded_at,
         count(*) FILTER (WHERE n > 1) AS repeated_items,
         count(*) FILTER (WHERE order_item_id IN (SELECT order_item_id FROM fact_orders)) AS stored_items
  FROM (SELECT source_file, loaded_at, order_item_id, count(*) AS n FROM dl GROUP BY ALL) GROUP BY ALL),
firsts AS (SELECT source_file, min(loaded_at) AS first_at FROM order_lines GROUP BY ALL)
SELECT r.source_file, r.loaded_at, r.lines, p.distinct_lines, i.repeated_items, p.null_dates, p.odd_status,
       i.stored_items, r.loaded_at = f.first_at AS first_landing
FROM raw r JOIN per_line p USING (source_file, loaded_at) JOIN items i USING (source_file, loaded_at)
JOIN firsts f USING (source_file)
