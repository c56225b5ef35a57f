-- Exact sale totals per month and category as known after every month of loading.
WITH lines AS (SELECT DISTINCT file, line_no, line, strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month FROM store_sale_lines),
fields AS (
  SELECT load_month, regexp_split_to_array(trim(line, array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')), '\s\s+') AS f FROM lines
),
sold AS (
  SELECT load_month, f[4] AS category, regexp_extract(f[1], '^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS ymd,
         trim(f[5], array_to_string([chr(x::INTEGER) for x in range(1, 33)], '')) AS amount
  FROM fields
  WHERE len(f) >= 6
    AND regexp_full_match(f[5], '[\x01-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x01-\x20]*')
),
loads AS (
  SELECT strftime(make_date(CAST(ymd.y AS INTEGER), 1, 1) + to_months(CAST(ymd.m AS INTEGER) - 1)
                  + to_days(CAST(ymd.d AS INTEGER) - 1), '%Y-%m') AS month, category, load_month, count(*) AS n_sales,
         sum(CASE WHEN contains(lower(amount), 'e') THEN CAST(CAST(amount AS DOUBLE) AS DECIMAL(28, 10))
                  ELSE CAST(amount AS DECIMAL(28, 10)) END) AS change
  FROM sold WHERE ymd.y <> '' AND isfinite(CAST(amount AS DOUBLE))
  GROUP BY 1, 2, 3
),
totals AS (SELECT *, sum(change) OVER (PARTITION BY month, category ORDER BY load_month) AS total FROM loads)
SELECT month, category, load_month, n_sales, CAST(change AS DOUBLE) AS change, CAST(total AS DOUBLE) AS total,
       regexp_replace(printf('%.2f', round_even(total, 2)), '^(-?)0\.', '\1.') AS total_text
FROM totals
