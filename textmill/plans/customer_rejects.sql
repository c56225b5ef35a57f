-- Customer lines that cannot be used, with the first failing reason: fewer than 7 fields after trimming
-- and splitting on '|' (trailing empty fields dropped), a nation that is not a 32-bit integer, or a
-- balance that is not a finite plain or scientific decimal number.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM customer_lines),
fields AS (
  SELECT file, line_no, line,
         string_split(rtrim(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '|'), '|') AS f
  FROM lines
),
checked AS (
  SELECT file, line_no, line,
         CASE
           WHEN len(f) < 7 THEN 'too_few_fields'
           WHEN NOT coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
             THEN 'bad_nation'
           WHEN NOT coalesce(regexp_full_match(f[6], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
                             AND isfinite(TRY_CAST(trim(f[6], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE)), false)
             THEN 'bad_balance'
         END AS reason
  FROM fields
)
SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
