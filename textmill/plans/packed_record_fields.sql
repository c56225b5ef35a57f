-- Shared by the packed-record counts: every non-empty ';' piece of a distinct line, split on ','
-- after trailing commas are cut, which drops trailing empty fields.
SELECT string_split(rtrim(record, ','), ',') AS fields
FROM (SELECT unnest(string_split(line, ';')) AS record
      FROM (SELECT DISTINCT file, line_no, line FROM packed_lines))
WHERE record <> ''
