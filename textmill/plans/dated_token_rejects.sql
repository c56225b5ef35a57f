-- Dated token lines that cannot be used: no comma at all, or a key before the first comma that, once
-- trimmed, does not start with y-m-d digit groups of at most 4, 2 and 2 digits.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM dated_token_lines)
SELECT file, line_no, line,
       CASE WHEN strpos(line, ',') = 0 THEN 'no_separator' ELSE 'bad_date' END AS reason
FROM lines
WHERE strpos(line, ',') = 0
   OR NOT regexp_matches(trim(split_part(line, ',', 1), array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')),
                         '^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}')
