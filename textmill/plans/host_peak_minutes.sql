-- The fullest window of 60 seconds that opens at one of the host's requests, the earliest of equals.
WITH timed AS MATERIALIZED ({timed_requests}),
windows AS (
  SELECT host, instant, count(*) OVER (PARTITION BY host ORDER BY instant
                                       RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS held
  FROM timed
)
SELECT host, held AS peak_requests, instant AS peak_start
FROM windows
QUALIFY row_number() OVER (PARTITION BY host ORDER BY held DESC, instant) = 1
