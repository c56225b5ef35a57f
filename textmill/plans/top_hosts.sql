-- The ten hosts with the most well-formed requests, ties broken by host in byte order.
WITH counts AS (
  SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 1) AS host, count(*) AS n_requests
  FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
  WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, host) AS INTEGER) AS rank, host, n_requests
FROM counts
ORDER BY n_requests DESC, host
LIMIT 10
