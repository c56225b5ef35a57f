-- Per day, token counts as a compact JSON object with keys in code point order ('{}' without tokens).
WITH periods AS (SELECT strftime(date, '%Y-%m-%d') AS period, tokens FROM ({dated_tokens})),
counted AS (
  SELECT period, token, count(*) AS n
  FROM (SELECT period, unnest(CASE WHEN len(tokens) = 0 THEN [NULL] ELSE tokens END) AS token FROM periods)
  GROUP BY 1, 2
)
SELECT period AS day,
       '{' || coalesce(string_agg(to_json(token) || ':' || n, ',' ORDER BY token) FILTER (WHERE token IS NOT NULL), '') || '}'
         AS counts_json
FROM counted
GROUP BY 1
