-- Distinct lines that landed (UTC date) more than seven days after their order date.
WITH dl AS (SELECT DISTINCT source_file, line_no, loaded_at, order_item_id, order_date_dateorders FROM order_lines
            WHERE order_date_dateorders IS NOT NULL),
parsed AS (SELECT *, strptime(order_date_dateorders, '%m/%d/%Y %H:%M') AS order_date FROM dl)
SELECT source_file, line_no, loaded_at, order_item_id, order_date,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS INT) AS lag_days
FROM parsed
WHERE date_diff('day', CAST(order_date AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) > 7
