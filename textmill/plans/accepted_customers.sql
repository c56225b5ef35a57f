-- Shared by the customer totals: accepted distinct customer lines with segment, nation and balance.
WITH fields AS (
  SELECT string_split(rtrim(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '|'), '|') AS f
  FROM (SELECT DISTINCT file, line_no, line FROM customer_lines)
),
typed AS (
  SELECT f[7] AS segment, TRY_CAST(f[4] AS INTEGER) AS nation,
         trim(f[6], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS balance_text
  FROM fields
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[6], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
)
SELECT segment, nation, CAST(balance_text AS DOUBLE) AS balance,
       CASE WHEN contains(lower(balance_text), 'e') THEN CAST(CAST(balance_text AS DOUBLE) AS DECIMAL(28, 10))
            ELSE CAST(balance_text AS DECIMAL(28, 10)) END AS exact
FROM typed
WHERE isfinite(CAST(balance_text AS DOUBLE))
