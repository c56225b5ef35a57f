-- Packed records (non-empty ';' pieces, numbered within their line) with fewer than three fields
-- once trailing empty fields are dropped.
WITH pieces AS (
  SELECT file, line_no, list_filter(string_split(line, ';'), lambda x: x <> '') AS records
  FROM (SELECT DISTINCT file, line_no, line FROM packed_lines)
),
numbered AS (
  SELECT file, line_no, CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no, unnest(records) AS record
  FROM pieces
)
SELECT file, line_no, record_no, record, 'too_few_fields' AS reason
FROM numbered
WHERE len(string_split(rtrim(record, ','), ',')) < 3 OR rtrim(record, ',') = ''
