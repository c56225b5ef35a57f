-- Per nation over every accepted customer line: count, mean, smallest and largest balance.
SELECT nation, count(*) AS n_customers, CAST(sum(exact) AS DOUBLE) / count(*) AS avg_balance,
       min(balance) AS min_balance, max(balance) AS max_balance
FROM ({accepted_customers})
GROUP BY 1
