-- Sale count and exact total per category and payment method.
SELECT category, payment, count(*) AS n_sales, CAST(sum(exact) AS DOUBLE) AS total,
       regexp_replace(printf('%.2f', round_even(sum(exact), 2)), '^(-?)0\.', '\1.') AS total_text
FROM ({accepted_sales})
GROUP BY 1, 2
