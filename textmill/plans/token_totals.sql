-- Occurrences of each token over all months, and the number of months it occurs in.
SELECT token, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_months FROM ({monthly_token_rows}) GROUP BY 1
