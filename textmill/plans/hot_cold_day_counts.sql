-- Labelled readings per date text and label.
SELECT date, label, count(*) AS n FROM ({hot_cold_days}) GROUP BY 1, 2
