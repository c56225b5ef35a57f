-- Requests and server errors per UTC hour: distinct well-formed lines with a valid time, as in hourly_request_counts.
WITH requests AS (
  SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" (\S+) (\d+)$',
                        ['host', 'time_text', 'method', 'path', 'status', 'bytes']) AS g
  FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
  WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
),
instants AS (
  SELECT timezone('UTC', try_strptime(g.time_text, '%d/%b/%Y:%H:%M:%S %z')) AS instant,
         regexp_full_match(g.status, '5[0-9][0-9]') AS failed
  FROM requests
  WHERE TRY_CAST(g.bytes AS BIGINT) IS NOT NULL AND regexp_full_match(g.time_text,
          '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
)
SELECT date_trunc('hour', instant) AS hour, count(*) AS n_requests, count(*) FILTER (failed) AS n_errors,
       count(*) FILTER (failed) / count(*) AS error_share
FROM instants
WHERE instant IS NOT NULL
GROUP BY 1
