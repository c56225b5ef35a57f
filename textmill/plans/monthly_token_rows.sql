-- Token occurrences per month: lines cut at the first comma, the key a lenient y-m-d date rolled over,
-- the payload stripped of whitespace and split on ',' with trailing empty tokens dropped.
WITH lines AS (SELECT DISTINCT file, line_no, line FROM dated_token_lines WHERE strpos(line, ',') > 0),
parts AS (
  SELECT regexp_extract(trim(split_part(line, ',', 1), array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')),
                        '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS ymd,
         regexp_replace(substr(line, strpos(line, ',') + 1), '\s', '', 'g') AS payload
  FROM lines
),
dated AS (
  SELECT strftime(make_date(CAST(ymd.y AS INTEGER), 1, 1) + to_months(CAST(ymd.m AS INTEGER) - 1)
                  + to_days(CAST(ymd.d AS INTEGER) - 1), '%Y-%m') AS month,
         CASE WHEN payload = '' THEN [''] WHEN rtrim(payload, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(payload, ','), ',') END AS tokens
  FROM parts
  WHERE ymd.y <> ''
)
SELECT month, token, count(*) AS n
FROM (SELECT month, unnest(tokens) AS token FROM dated)
GROUP BY 1, 2
