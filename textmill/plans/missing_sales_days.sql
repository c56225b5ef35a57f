-- Runs of days without sales between two days with sales of the same store.
WITH dated AS (
  SELECT store, regexp_extract(sale_date, '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS ymd
  FROM ({accepted_sales})
),
days AS (
  SELECT DISTINCT store, CAST(make_date(CAST(ymd.y AS INTEGER), 1, 1) + to_months(CAST(ymd.m AS INTEGER) - 1)
                              + to_days(CAST(ymd.d AS INTEGER) - 1) AS DATE) AS day
  FROM dated WHERE ymd.y <> ''
),
neighbours AS (SELECT store, day, lead(day) OVER (PARTITION BY store ORDER BY day) AS next_day FROM days)
SELECT store, day + 1 AS first_day, next_day - 1 AS last_day, CAST(next_day - day - 1 AS BIGINT) AS n_days
FROM neighbours
WHERE next_day - day > 1
