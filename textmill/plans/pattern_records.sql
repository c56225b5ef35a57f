-- Multi-line records: the k-th whole-line timestamp of a file opens record k (its header); body lines
-- are joined by newlines; lines before the first timestamp are record 0; records without a body are dropped.
WITH numbered AS ({console_lines_numbered})
SELECT file, record_no,
       max(CASE WHEN is_delimiter THEN line END) AS header,
       string_agg(CASE WHEN NOT is_delimiter THEN line END, chr(10) ORDER BY line_no) AS body
FROM numbered
GROUP BY file, record_no
HAVING count(*) FILTER (WHERE NOT is_delimiter) > 0
