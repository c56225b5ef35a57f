-- Typed sale table: every accepted distinct line, fields by position.
WITH fields AS (
  SELECT file, line_no,
         regexp_split_to_array(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '\s\s+') AS f
  FROM (SELECT DISTINCT file, line_no, line FROM store_sale_lines)
)
SELECT file, line_no, f[1] AS sale_date, f[2] AS sale_time, f[3] AS store, f[4] AS category,
       TRY_CAST(trim(f[5], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE) AS amount,
       f[6] AS payment
FROM fields
WHERE len(f) >= 6
  AND regexp_full_match(f[5], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
  AND isfinite(TRY_CAST(trim(f[5], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE))
