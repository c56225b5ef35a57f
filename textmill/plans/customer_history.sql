-- Successive records per customer: of each load the last accepted line by file and line number, without those
-- equal to the record before them, each valid until the next one.
WITH loads AS (SELECT DISTINCT file, line_no, make_timestamp(epoch_us(loaded_at)) AS loaded_at FROM customer_lines),
versions AS (
  SELECT r.*, loaded_at
  FROM ({customer_records}) r JOIN loads USING (file, line_no)
  QUALIFY row_number() OVER (PARTITION BY cust_key, loaded_at ORDER BY file DESC, line_no DESC) = 1
),
changes AS (
  SELECT *, row(name, address, nation, phone, balance, segment, comment) AS details
  FROM versions
  WINDOW w AS (PARTITION BY cust_key ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR lag(details) OVER w IS DISTINCT FROM details
)
SELECT cust_key, name, address, nation, phone, balance, segment, comment, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY cust_key ORDER BY loaded_at) AS valid_to
FROM changes
