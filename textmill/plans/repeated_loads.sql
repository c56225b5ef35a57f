-- Files whose lines arrived more than once, per line table: lines and the largest number of copies.
WITH copies AS (
  SELECT 'customer_lines' AS source, file, line_no, count(*) AS copies FROM customer_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'store_sale_lines' AS source, file, line_no, count(*) AS copies FROM store_sale_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'temperature_lines' AS source, file, line_no, count(*) AS copies FROM temperature_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'weather_lines' AS source, file, line_no, count(*) AS copies FROM weather_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'dated_token_lines' AS source, file, line_no, count(*) AS copies FROM dated_token_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'access_log_lines' AS source, file, line_no, count(*) AS copies FROM access_log_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'packed_lines' AS source, file, line_no, count(*) AS copies FROM packed_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'record_log_lines' AS source, file, line_no, count(*) AS copies FROM record_log_lines GROUP BY file, line_no
)
SELECT source, file, count(*) AS n_lines, max(copies) AS n_loads
FROM copies
GROUP BY source, file
HAVING max(copies) > 1
