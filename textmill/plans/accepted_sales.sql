-- Shared by the sales totals: accepted distinct sale lines with the exact amount.
WITH fields AS (
  SELECT regexp_split_to_array(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '\s\s+') AS f
  FROM (SELECT DISTINCT file, line_no, line FROM store_sale_lines)
),
amounts AS (
  SELECT f[1] AS sale_date, f[3] AS store, f[4] AS category, f[6] AS payment,
         trim(f[5], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS amount
  FROM fields
  WHERE len(f) >= 6
    AND regexp_full_match(f[5], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
)
SELECT sale_date, store, category, payment,
       CASE WHEN contains(lower(amount), 'e') THEN CAST(CAST(amount AS DOUBLE) AS DECIMAL(28, 10))
            ELSE CAST(amount AS DECIMAL(28, 10)) END AS exact
FROM amounts
WHERE isfinite(CAST(amount AS DOUBLE))
