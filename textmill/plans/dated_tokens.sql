-- Shared by the token histograms: accepted distinct lines with their lenient date and token list.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM dated_token_lines WHERE strpos(line, ',') > 0),
parts AS (
  SELECT regexp_extract(trim(split_part(line, ',', 1), array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')),
                        '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS ymd,
         regexp_replace(substr(line, strpos(line, ',') + 1), '\s', '', 'g') AS payload
  FROM lines
)
SELECT make_date(CAST(ymd.y AS INTEGER), 1, 1) + to_months(CAST(ymd.m AS INTEGER) - 1)
         + to_days(CAST(ymd.d AS INTEGER) - 1) AS date,
       CASE WHEN payload = '' THEN [''] WHEN rtrim(payload, ',') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(payload, ','), ',') END AS tokens
FROM parts
WHERE ymd.y <> ''
