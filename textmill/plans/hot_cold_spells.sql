-- Runs of consecutive days with the same label per station, with the highest reading of a hot and the lowest of a cold run.
WITH readings AS (
  SELECT station, TRY_CAST(substr(date, 1, 4) || '-' || substr(date, 5, 2) || '-' || substr(date, 7, 2) AS DATE) AS day, reading
  FROM ({weather_readings})
  WHERE regexp_full_match(date, '[0-9]{8}') AND NOT starts_with(date, '0000')
),
days AS (
  SELECT station, CASE WHEN reading > 40 THEN 'Hot Day' ELSE 'Cold Day' END AS label, day, max(reading) AS high, min(reading) AS low
  FROM readings
  WHERE day IS NOT NULL AND (reading > 40 OR reading < 10)
  GROUP BY ALL
),
placed AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY station, label ORDER BY day) AS INTEGER) AS run FROM days
)
SELECT station, label, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       CASE label WHEN 'Hot Day' THEN max(high) ELSE min(low) END AS extreme
FROM placed
GROUP BY station, label, run
