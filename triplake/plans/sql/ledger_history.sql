SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY attempt_seq) AS attempt_number,
       attempt_seq, status, row_count, CAST(ingested_at AS TIMESTAMPTZ) AS ingested_at, error,
       attempt_seq = max(attempt_seq) OVER (PARTITION BY year, month) AS is_last
FROM ingest_attempts
