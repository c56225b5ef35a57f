-- Shared by the temperature queries: accepted distinct lines as (year key, temperature).
WITH fields AS (
  SELECT regexp_split_to_array(
           regexp_replace(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '(\s*,\s*)+$', ''),
           '\s*,\s*') AS f
  FROM (SELECT DISTINCT file, line_no, line FROM temperature_lines)
)
SELECT f[1] AS year, TRY_CAST(f[2] AS INTEGER) AS t
FROM fields
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
