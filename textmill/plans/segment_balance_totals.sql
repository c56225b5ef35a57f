-- Exact total balance per segment over every accepted customer line.
SELECT segment, CAST(sum(exact) AS DOUBLE) AS total,
       regexp_replace(printf('%.2f', round_even(sum(exact), 2)), '^(-?)0\.', '\1.') AS total_text
FROM ({accepted_customers})
GROUP BY 1
