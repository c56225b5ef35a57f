-- Words (letters, marks and digits, in lower case) per console record, weighted by how few records hold them.
WITH body AS MATERIALIZED (SELECT file, record_no, line FROM ({console_lines_numbered}) WHERE NOT is_delimiter),
hits AS (
  SELECT lower(word) AS word, file, record_no, count(*) AS n_hits
  FROM (SELECT file, record_no, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}]+')) AS word FROM body)
  GROUP BY ALL
),
held AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_records FROM hits)
SELECT word, file, CAST(record_no AS BIGINT) AS record_no, n_hits, n_records,
       n_hits * ln((SELECT count(*) FROM (SELECT DISTINCT file, record_no FROM body)) / n_records) AS weight
FROM held
