-- Well-formed requests: distinct lines wholly matching the common log format with bytes within 64 bits.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM access_log_lines),
groups AS (
  SELECT file, line_no,
         regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$',
                        ['host', 'time_text', 'method', 'path', 'bytes']) AS g
  FROM lines
  WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
)
SELECT file, line_no, g.host, g.time_text, g.method, g.path, TRY_CAST(g.bytes AS BIGINT) AS bytes
FROM groups
WHERE TRY_CAST(g.bytes AS BIGINT) IS NOT NULL
