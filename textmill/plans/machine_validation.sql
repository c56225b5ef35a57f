-- States, symbols, and ambiguous and missing pairs of both per machine, from its distinct transitions.
WITH transitions AS MATERIALIZED (
  SELECT DISTINCT fields[1] AS machine, fields[2] AS from_state, fields[3] AS symbol, fields[4] AS to_state
  FROM ({packed_record_fields}) WHERE len(fields) >= 4
),
states AS (SELECT machine, from_state AS state FROM transitions UNION SELECT machine, to_state FROM transitions),
symbols AS (SELECT DISTINCT machine, symbol FROM transitions),
pairs AS (SELECT machine, from_state AS state, symbol, count(*) AS n FROM transitions GROUP BY ALL),
expected AS (SELECT machine, state, symbol FROM states JOIN symbols USING (machine))
SELECT machine, count(DISTINCT state) AS n_states, count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (n > 1) AS n_ambiguous, count(*) FILTER (n IS NULL) AS n_missing
FROM expected LEFT JOIN pairs USING (machine, state, symbol)
GROUP BY machine
