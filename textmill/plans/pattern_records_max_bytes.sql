-- Multi-line records whose body is under 4096 bytes (UTF-8 bytes plus one per body line).
WITH numbered AS ({console_lines_numbered})
SELECT file, record_no,
       max(CASE WHEN is_delimiter THEN line END) AS header,
       string_agg(CASE WHEN NOT is_delimiter THEN line END, chr(10) ORDER BY line_no) AS body
FROM numbered
GROUP BY file, record_no
HAVING count(*) FILTER (WHERE NOT is_delimiter) > 0
   AND sum(octet_length(encode(line)) + 1) FILTER (WHERE NOT is_delimiter) < 4096
