-- Per console file with records: smallest, largest and mean record size (UTF-8 bytes plus one per body line).
WITH numbered AS ({console_lines_numbered}),
sizes AS (
  SELECT file, record_no, sum(octet_length(encode(line)) + 1) AS bytes
  FROM numbered
  WHERE NOT is_delimiter
  GROUP BY file, record_no
)
SELECT file, CAST(min(bytes) AS BIGINT) AS min_bytes, CAST(max(bytes) AS BIGINT) AS max_bytes,
       CAST(avg(bytes) AS DOUBLE) AS avg_bytes
FROM sizes
GROUP BY file
