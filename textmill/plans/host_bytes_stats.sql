-- Per host: requests, exact total bytes and mean bytes, over distinct well-formed lines whose byte
-- count fits 64 bits.
WITH requests AS (
  SELECT regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 1) AS host,
         TRY_CAST(regexp_extract(line, '^(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)$', 5) AS BIGINT) AS bytes
  FROM (SELECT DISTINCT file, line_no, line FROM access_log_lines)
  WHERE regexp_full_match(line, '(\S+) - - \[(.+)] "(\S+) (/\S*) HTTP/\S+" \S+ (\d+)')
)
SELECT host, count(*) AS n_requests, CAST(sum(bytes) AS DECIMAL(38, 0)) AS total_bytes,
       CAST(sum(bytes) AS DOUBLE) / count(*) AS avg_bytes
FROM requests
WHERE bytes IS NOT NULL
GROUP BY 1
