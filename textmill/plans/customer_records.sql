-- Typed customer table: every accepted distinct line, fields by position (comment NULL when absent).
WITH fields AS (
  SELECT file, line_no,
         string_split(rtrim(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '|'), '|') AS f
  FROM (SELECT DISTINCT file, line_no, line FROM customer_lines)
)
SELECT file, line_no, f[1] AS cust_key, f[2] AS name, f[3] AS address, TRY_CAST(f[4] AS INTEGER) AS nation,
       f[5] AS phone, TRY_CAST(trim(f[6], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE) AS balance,
       f[7] AS segment, f[8] AS comment
FROM fields
WHERE len(f) >= 7 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[6], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
  AND isfinite(TRY_CAST(trim(f[6], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE))
