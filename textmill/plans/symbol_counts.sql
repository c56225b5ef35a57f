-- Records per symbol among records of at least three fields whose symbol is exactly 'a' or 'b'.
SELECT fields[3] AS symbol, count(*) AS n_records
FROM ({packed_record_fields})
WHERE len(fields) >= 3 AND fields[3] IN ('a', 'b')
GROUP BY 1
