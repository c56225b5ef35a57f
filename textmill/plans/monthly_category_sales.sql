-- Exact sale totals per month of the leniently read sale date (y-m-d digit groups, rolled over) and category.
WITH dated AS (
  SELECT category, exact,
         regexp_extract(sale_date, '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS ymd
  FROM ({accepted_sales})
)
SELECT strftime(make_date(CAST(ymd.y AS INTEGER), 1, 1) + to_months(CAST(ymd.m AS INTEGER) - 1)
                + to_days(CAST(ymd.d AS INTEGER) - 1), '%Y-%m') AS month,
       category, CAST(sum(exact) AS DOUBLE) AS total,
       regexp_replace(printf('%.2f', round_even(sum(exact), 2)), '^(-?)0\.', '\1.') AS total_text
FROM dated
WHERE ymd.y <> ''
GROUP BY 1, 2
