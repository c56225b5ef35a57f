-- Records per full transition among records of at least four fields.
SELECT fields[1] AS machine, fields[2] AS from_state, fields[3] AS symbol, fields[4] AS to_state, count(*) AS n_records
FROM ({packed_record_fields})
WHERE len(fields) >= 4
GROUP BY 1, 2, 3, 4
