-- Per console file: records with a body, their body lines, and the file's delimiter lines.
WITH numbered AS ({console_lines_numbered}),
records AS (
  SELECT file, record_no, count(*) FILTER (WHERE NOT is_delimiter) AS n_body,
         count(*) FILTER (WHERE is_delimiter) AS n_delimiters
  FROM numbered
  GROUP BY file, record_no
)
SELECT file, count(*) FILTER (WHERE n_body > 0) AS n_records, CAST(sum(n_body) AS BIGINT) AS n_body_lines,
       CAST(sum(n_delimiters) AS BIGINT) AS n_delimiters
FROM records
GROUP BY file
