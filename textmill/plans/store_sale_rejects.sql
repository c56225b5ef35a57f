-- Sale lines that cannot be used: fewer than 6 fields after trimming and splitting at runs of two or
-- more whitespace characters, else an amount that is not a finite plain or scientific decimal number.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM store_sale_lines),
fields AS (
  SELECT file, line_no, line,
         regexp_split_to_array(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '\s\s+') AS f
  FROM lines
),
checked AS (
  SELECT file, line_no, line,
         CASE
           WHEN len(f) < 6 OR (len(f) = 1 AND f[1] = '') THEN 'too_few_fields'
           WHEN NOT coalesce(regexp_full_match(f[5], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
                             AND isfinite(TRY_CAST(trim(f[5], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS DOUBLE)), false)
             THEN 'bad_amount'
         END AS reason
  FROM fields
)
SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
