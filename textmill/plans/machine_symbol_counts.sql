-- Records per machine and symbol among records of at least three fields.
SELECT fields[1] AS machine, fields[3] AS symbol, count(*) AS n_records
FROM ({packed_record_fields})
WHERE len(fields) >= 3
GROUP BY 1, 2
