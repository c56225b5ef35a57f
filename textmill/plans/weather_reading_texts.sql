-- Shared by the weather queries: for distinct lines of at least 7 fields (trimmed, split on whitespace
-- runs), the daily maximum (field 5) and minimum (field 6) texts, one row per measure.
WITH fields AS (
  SELECT file, line_no, line,
         regexp_split_to_array(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '\s+') AS f
  FROM (SELECT DISTINCT file, line_no, line FROM weather_lines)
)
SELECT file, line_no, line, f[1] AS station, f[2] AS date, 'max' AS measure, f[6] AS text FROM fields WHERE len(f) >= 7
UNION ALL
SELECT file, line_no, line, f[1] AS station, f[2] AS date, 'min' AS measure, f[7] AS text FROM fields WHERE len(f) >= 7
