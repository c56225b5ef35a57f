-- Groups of customer keys whose latest details share the phone's digits, or name and address without case and blanks.
WITH RECURSIVE loads AS (SELECT DISTINCT file, line_no, loaded_at FROM customer_lines),
latest AS MATERIALIZED (
  SELECT cust_key, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         regexp_replace(lower(name), '\s', '', 'g') AS name, regexp_replace(lower(address), '\s', '', 'g') AS address
  FROM ({customer_records}) JOIN loads USING (file, line_no)
  QUALIFY row_number() OVER (PARTITION BY cust_key ORDER BY loaded_at DESC, file DESC, line_no DESC) = 1
),
links AS MATERIALIZED (
  SELECT a.cust_key AS a, b.cust_key AS b FROM latest a JOIN latest b ON a.phone = b.phone AND a.phone <> ''
  UNION
  SELECT a.cust_key, b.cust_key FROM latest a JOIN latest b ON a.name = b.name AND a.address = b.address AND a.name <> '' AND a.address <> ''
),
reached AS (
  SELECT cust_key AS a, cust_key AS b FROM latest
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS cust_key, min(b) AS group_key, count(*) AS n_customers
FROM reached
GROUP BY a
