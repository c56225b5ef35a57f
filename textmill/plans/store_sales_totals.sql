-- Exact sale totals per store, rendered half-even without a leading zero.
SELECT store, CAST(sum(exact) AS DOUBLE) AS total,
       regexp_replace(printf('%.2f', round_even(sum(exact), 2)), '^(-?)0\.', '\1.') AS total_text
FROM ({accepted_sales})
GROUP BY 1
