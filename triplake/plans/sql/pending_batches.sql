WITH wanted AS (
    SELECT DISTINCT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month FROM run_requests
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
),
state AS (SELECT year, month, arg_max(status, attempt_seq) AS last_status, count(*) AS attempts
          FROM ingest_attempts GROUP BY year, month)
SELECT w.year, w.month, s.last_status, coalesce(s.attempts, 0) AS attempts
FROM wanted w LEFT JOIN state s ON s.year = w.year AND s.month = w.month
WHERE s.last_status IS NULL OR s.last_status <> 'success'
