-- Per station: count, lowest, highest and mean of its recorded daily maximum readings.
SELECT station, count(*) AS n_readings, min(reading) AS low, max(reading) AS high, avg(CAST(reading AS DOUBLE)) AS mean
FROM ({weather_readings})
WHERE measure = 'max'
GROUP BY 1
