-- Console messages by wording: words that hold a digit become '#', and a message's time is that of the nearest
-- timestamp line above it (NULL where that one is no valid time).
WITH numbered AS MATERIALIZED ({console_lines_numbered}),
headers AS (
  SELECT file, record_no, regexp_replace(substr(line, 6), '\s', ' ', 'g') AS time_text FROM numbered WHERE is_delimiter
),
times AS (
  SELECT file, record_no,
         CASE WHEN regexp_full_match(time_text,
                '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN timezone('UTC', try_strptime(time_text || ' +0000', '%d %b %Y %H:%M:%S %z')) END AS seen_at
  FROM headers
)
SELECT regexp_replace(line, '[^ \t\n\x0B\f\r]*[0-9][^ \t\n\x0B\f\r]*', '#', 'g') AS pattern,
       count(*) AS n_lines, count(DISTINCT file) AS n_files, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM numbered LEFT JOIN times USING (file, record_no)
WHERE NOT is_delimiter AND regexp_matches(line, '[^ \t\n\x0B\f\r]')
GROUP BY 1
