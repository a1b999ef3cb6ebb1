WITH firsts AS (
  SELECT source_file, min(loaded_at) AS loaded_at FROM order_lines GROUP BY source_file
), ranked AS (
  SELECT l.*, row_number() OVER (
    PARTITION BY customer_id, loaded_at ORDER BY source_file DESC, line_no DESC) AS nth
  FROM order_lines l JOIN firsts USING (source_file, loaded_at)
  WHERE customer_id IS NOT NULL
), states AS (
  SELECT customer_id, f_name, l_name, segment, city, state, country, CAST(NULL AS TIMESTAMPTZ) AS valid_from
  FROM dim_customers
  UNION ALL
  SELECT customer_id, customer_fname, customer_lname, customer_segment, customer_city, customer_state,
    customer_country, loaded_at
  FROM ranked WHERE nth = 1
), changes AS (
  SELECT *,
    row_number() OVER w = 1 OR (f_name, l_name, segment, city, state, country) IS DISTINCT FROM
      (lag(f_name) OVER w, lag(l_name) OVER w, lag(segment) OVER w, lag(city) OVER w, lag(state) OVER w,
       lag(country) OVER w) AS is_new
  FROM states
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, f_name, l_name, segment, city, state, country, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM changes WHERE is_new
