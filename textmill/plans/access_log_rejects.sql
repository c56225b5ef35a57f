-- Access-log lines that are not well-formed requests: empty, not wholly matching the common log format,
-- or with a byte count beyond 64 bits.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM access_log_lines)
SELECT file, line_no, line, CASE WHEN line = '' THEN 'empty' ELSE 'no_match' END AS reason
FROM lines
WHERE NOT regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
   OR TRY_CAST(regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 5) AS BIGINT) IS NULL
