-- Hot and cold day labels from the daily maximum readings only.
SELECT date, CASE WHEN reading > 40 THEN 'Hot Day' ELSE 'Cold Day' END AS label
FROM ({weather_readings})
WHERE measure = 'max' AND (reading > 40 OR reading < 10)
