-- Per year key: minimum, maximum, exact mean, and the mean rounded half-even to two places in
-- integer arithmetic, written without a zero before the point.
WITH sums AS (
  SELECT year, min(t) AS min_temp, max(t) AS max_temp, CAST(sum(t) AS HUGEINT) * 100 AS s, count(*) AS n
  FROM ({temperature_readings})
  GROUP BY 1
),
floored AS (
  SELECT *, (s - (((s % n) + n) % n)) // n AS q FROM sums
),
rounded AS (
  SELECT *, q + CASE WHEN 2 * (s - q * n) > n OR (2 * (s - q * n) = n AND q % 2 <> 0) THEN 1 ELSE 0 END AS cents
  FROM floored
)
SELECT year, min_temp, max_temp, CAST(s AS DOUBLE) / 100 / n AS avg_temp,
       (CASE WHEN s < 0 THEN '-' ELSE '' END)
       || (CASE WHEN abs(cents) >= 100 THEN CAST(abs(cents) // 100 AS VARCHAR) ELSE '' END)
       || '.' || lpad(CAST(abs(cents) % 100 AS VARCHAR), 2, '0') AS avg_text
FROM rounded
