-- Quarantined rows per source table and reason, over the quarantines of all line tables.
SELECT source, reason, count(*) AS n_rejected
FROM (
  SELECT 'customer_lines' AS source, reason FROM ({customer_rejects})
  UNION ALL SELECT 'store_sale_lines', reason FROM ({store_sale_rejects})
  UNION ALL SELECT 'temperature_lines', reason FROM ({temperature_rejects})
  UNION ALL SELECT 'weather_lines', reason FROM ({weather_rejects})
  UNION ALL SELECT 'dated_token_lines', reason FROM ({dated_token_rejects})
  UNION ALL SELECT 'access_log_lines', reason FROM ({access_log_rejects})
  UNION ALL SELECT 'packed_lines', reason FROM ({packed_record_rejects})
)
GROUP BY 1, 2
