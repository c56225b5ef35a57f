-- Requests per HTTP method: distinct matching lines whose byte count fits 64 bits, grouped by method.
SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 3) AS method,
       count(*) AS n_requests
FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
  AND TRY_CAST(regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 5) AS BIGINT) IS NOT NULL
GROUP BY 1
