SELECT year, month, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'success') AS successes,
       min(CAST(ingested_at AS TIMESTAMPTZ)) AS first_attempt_at, max(CAST(ingested_at AS TIMESTAMPTZ)) AS last_attempt_at,
       arg_max(status, attempt_seq) AS last_status,
       arg_max({'v': error}, attempt_seq) FILTER (WHERE status = 'failed').v AS last_error,
       coalesce(min(attempt_seq) FILTER (WHERE status = 'success') < max(attempt_seq) FILTER (WHERE status = 'failed'), FALSE)
           AS flapped
FROM ingest_attempts GROUP BY year, month
