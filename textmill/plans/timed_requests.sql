-- Shared by the queries over request times: distinct well-formed requests with their host, path, bytes and UTC time.
WITH requests AS (
  SELECT file, line_no, regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$',
                                       ['host', 'time_text', 'method', 'path', 'bytes']) AS g
  FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
  WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
),
timed AS (
  SELECT file, line_no, g.host, g.path, TRY_CAST(g.bytes AS BIGINT) AS bytes,
         timezone('UTC', try_strptime(g.time_text, '%d/%b/%Y:%H:%M:%S %z')) AS instant
  FROM requests
  WHERE regexp_full_match(g.time_text,
          '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
)
SELECT * FROM timed WHERE instant IS NOT NULL AND bytes IS NOT NULL
