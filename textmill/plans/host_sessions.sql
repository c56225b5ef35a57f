-- Sessions per host: requests with a valid time in time order (then file, line number), cut where more than
-- 30 minutes pass without one.
WITH opened AS (
  SELECT *, coalesce(instant - lag(instant) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM ({timed_requests})
  WINDOW w AS (PARTITION BY host ORDER BY instant, file, line_no)
),
numbered AS (
  SELECT *, sum(opens::BIGINT) OVER (PARTITION BY host ORDER BY instant, file, line_no ROWS UNBOUNDED PRECEDING) AS session
  FROM opened
)
SELECT host, min(instant) AS started_at, max(instant) AS ended_at, count(*) AS n_requests,
       CAST(sum(bytes) AS DECIMAL(38, 0)) AS total_bytes,
       first(path ORDER BY instant, file, line_no) AS entry_path, last(path ORDER BY instant, file, line_no) AS exit_path
FROM numbered
GROUP BY host, session
