-- Exact sale totals per category: lines trimmed, split at runs of two or more whitespace characters,
-- at least six fields and a finite decimal amount in field 4; total rendered half-even without a leading zero.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM store_sale_lines),
fields AS (
  SELECT regexp_split_to_array(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '\s\s+') AS f
  FROM lines
),
amounts AS (
  SELECT f[4] AS category, trim(f[5], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS amount
  FROM fields
  WHERE len(f) >= 6
    AND regexp_full_match(f[5], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
),
totals AS (
  SELECT category,
         sum(CASE WHEN contains(lower(amount), 'e') THEN CAST(CAST(amount AS DOUBLE) AS DECIMAL(28, 10))
                  ELSE CAST(amount AS DECIMAL(28, 10)) END) AS exact
  FROM amounts
  WHERE isfinite(CAST(amount AS DOUBLE))
  GROUP BY 1
)
SELECT category, CAST(exact AS DOUBLE) AS total,
       regexp_replace(printf('%.2f', round_even(exact, 2)), '^(-?)0\.', '\1.') AS total_text
FROM totals
