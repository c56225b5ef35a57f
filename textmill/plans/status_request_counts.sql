-- Requests per HTTP status as written, over distinct well-formed lines whose byte count fits 64 bits.
SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" (\S+) (\d+)$', 5) AS status,
       count(*) AS n_requests
FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
  AND TRY_CAST(regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" (\S+) (\d+)$', 6) AS BIGINT) IS NOT NULL
GROUP BY 1
