-- Recorded readings: texts other than -9999.0 that are finite decimal numbers, as 32-bit floats.
SELECT file, line_no, measure, station, date, TRY_CAST(trim(text) AS FLOAT) AS reading
FROM ({weather_reading_texts})
WHERE text <> '-9999.0'
  AND regexp_full_match(text, '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
  AND isfinite(TRY_CAST(trim(text) AS FLOAT))
