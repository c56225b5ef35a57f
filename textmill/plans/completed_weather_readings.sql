-- The last loaded reading per station, day and measure; days only marked as missing lie on the line between their neighbours.
WITH loads AS (SELECT DISTINCT file, line_no, loaded_at FROM weather_lines),
texts AS (
  SELECT station, measure, file, line_no, loaded_at, text,
         TRY_CAST(substr(date, 1, 4) || '-' || substr(date, 5, 2) || '-' || substr(date, 7, 2) AS DATE) AS day
  FROM ({weather_reading_texts}) JOIN loads USING (file, line_no)
  WHERE regexp_full_match(date, '[0-9]{8}') AND NOT starts_with(date, '0000')
),
reports AS (
  SELECT t.station, t.day, t.measure, t.file, t.line_no, t.loaded_at, CAST(r.reading AS DOUBLE) AS reading
  FROM texts t LEFT JOIN ({weather_readings}) r ON r.file = t.file AND r.line_no = t.line_no AND r.measure = t.measure
  WHERE day IS NOT NULL AND (t.text = '-9999.0' OR r.reading IS NOT NULL)
),
days AS (
  SELECT station, day, measure, last(reading ORDER BY loaded_at, file, line_no) FILTER (reading IS NOT NULL) AS read
  FROM reports GROUP BY ALL
),
around AS (
  SELECT *, CASE WHEN read IS NOT NULL THEN {'day': day, 'value': read} END AS known,
         last_value(known IGNORE NULLS) OVER (PARTITION BY station, measure ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
         first_value(known IGNORE NULLS) OVER (PARTITION BY station, measure ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b
  FROM days
)
SELECT station, day, measure, coalesce(read, a.value + (b.value - a.value) * (day - a.day) / (b.day - a.day)) AS value,
       CASE WHEN read IS NULL THEN CAST(b.day - a.day AS BIGINT) END AS gap_days
FROM around
