"""DataFrame operators: validation with reasons, filters and labels, aggregates, set operations,
running sums, parse-once projection, key/payload and log-table helpers, and bounded-memory sketches."""
