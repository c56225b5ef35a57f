-- Requests per UTC hour of request time: distinct well-formed lines (bytes within 64 bits) whose time
-- text is exactly dd/Mon/yyyy:HH:mm:ss +hhmm with a title-case English month and a valid date and time.
WITH requests AS (
  SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 2) AS time_text
  FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
  WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
    AND TRY_CAST(regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 5) AS BIGINT) IS NOT NULL
),
instants AS (
  SELECT timezone('UTC', try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z')) AS instant
  FROM requests
  WHERE regexp_full_match(time_text,
          '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
)
SELECT date_trunc('hour', instant) AS hour, count(*) AS n_requests
FROM instants
WHERE instant IS NOT NULL
GROUP BY 1
