-- Every packed record: non-empty ';' pieces numbered within their line, split on ',' with trailing
-- empty fields dropped.
WITH pieces AS (
  SELECT file, line_no, list_filter(string_split(line, ';'), lambda x: x <> '') AS records
  FROM (SELECT DISTINCT file, line_no, line FROM packed_lines)
),
numbered AS (
  SELECT file, line_no, CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no, unnest(records) AS record
  FROM pieces
)
SELECT file, line_no, record_no, record,
       CASE WHEN rtrim(record, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(record, ','), ',') END AS fields
FROM numbered
