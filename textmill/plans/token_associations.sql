-- Pairs of different tokens on one line, with the lines holding each, and how far they exceed chance.
WITH dated AS MATERIALIZED (
  SELECT row_number() OVER () AS id, list_distinct(tokens) AS tokens FROM ({dated_tokens})
),
held AS MATERIALIZED (SELECT id, unnest(tokens) AS token FROM dated),
single AS (SELECT token, count(*) AS n FROM held GROUP BY token),
pairs AS (
  SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_both
  FROM held a JOIN held b ON a.id = b.id AND a.token < b.token
  GROUP BY 1, 2
)
SELECT token_a, token_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(*) FROM dated)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.token = token_a JOIN single b ON b.token = token_b
