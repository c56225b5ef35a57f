-- Labelled readings per yyyy-MM month of eight-digit date texts, and label.
SELECT substr(date, 1, 4) || '-' || substr(date, 5, 2) AS month, label, count(*) AS n
FROM ({hot_cold_days})
WHERE regexp_full_match(date, '[0-9]{8}')
GROUP BY 1, 2
