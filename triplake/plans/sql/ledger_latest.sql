SELECT year, month, max(attempt_seq) AS last_attempt_seq, arg_max(status, attempt_seq) AS last_status,
       arg_max({'v': row_count}, attempt_seq).v AS last_row_count, arg_max(status, attempt_seq) = 'success' AS is_ingested
FROM ingest_attempts GROUP BY year, month
