-- Shared by the console record queries: distinct lines with their delimiter flag and record number
-- (delimiters at or before the line within its file).
SELECT file, line_no, line, is_delimiter,
       sum(CAST(is_delimiter AS BIGINT)) OVER (PARTITION BY file ORDER BY line_no) AS record_no
FROM (
  SELECT file, line_no, line,
         regexp_full_match(line, '[A-Za-z]{3},\s\d{2}\s[A-Za-z]{3}\s\d{4,}\s\d{2}:\d{2}:\d{2}') AS is_delimiter
  FROM (SELECT DISTINCT file, line_no, line FROM record_log_lines)
)
