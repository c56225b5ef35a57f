-- Requests per client host: distinct lines that wholly match the common log format, grouped by host.
SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 1) AS host,
       count(*) AS n_requests
FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
GROUP BY 1
