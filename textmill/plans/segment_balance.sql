-- Customers with balance above 8000 in nations 2 to 14, per segment: count and mean balance.
-- Lines are trimmed of control characters and blanks, split on '|' after trailing pipes are cut.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM customer_lines),
fields AS (
  SELECT string_split(rtrim(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '|'), '|') AS f
  FROM lines
),
typed AS (
  SELECT f[7] AS segment,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS nation,
         CASE WHEN regexp_full_match(f[6], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
              THEN TRY_CAST(trim(f[6], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE) END AS balance
  FROM fields
  WHERE len(f) >= 7
)
SELECT segment, count(*) AS n_customers, avg(balance) AS avg_balance
FROM typed
WHERE nation IS NOT NULL AND isfinite(balance) AND balance > 8000 AND nation > 1 AND nation < 15
GROUP BY 1
