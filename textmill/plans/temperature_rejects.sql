-- Reading lines that cannot be used: fewer than 2 fields after trimming, cutting trailing separators
-- and splitting at commas with surrounding whitespace, else a temperature that is not a 32-bit integer.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM temperature_lines),
fields AS (
  SELECT file, line_no, line,
         regexp_split_to_array(
           regexp_replace(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '(\s*,\s*)+$', ''),
           '\s*,\s*') AS f
  FROM lines
),
checked AS (
  SELECT file, line_no, line,
         CASE
           WHEN len(f) < 2 THEN 'too_few_fields'
           WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false)
             THEN 'bad_temperature'
         END AS reason
  FROM fields
)
SELECT file, line_no, line, reason FROM checked WHERE reason IS NOT NULL
