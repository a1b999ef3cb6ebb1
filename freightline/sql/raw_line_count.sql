-- Number of raw lines, repeats included.
SELECT count(*) AS rows FROM order_lines
