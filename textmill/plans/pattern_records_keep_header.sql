-- Multi-line records with the timestamp line at the top: header, newline, body (record 0 is its body).
SELECT file, record_no, concat_ws(chr(10), header, body) AS record FROM ({pattern_records})
