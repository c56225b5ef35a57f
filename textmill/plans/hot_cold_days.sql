-- One label per recorded reading: above 40 is a hot day, below 10 a cold day (as 32-bit floats).
SELECT date, CASE WHEN reading > 40 THEN 'Hot Day' ELSE 'Cold Day' END AS label
FROM ({weather_readings})
WHERE reading > 40 OR reading < 10
