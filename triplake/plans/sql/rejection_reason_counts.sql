-- uses: trip_warehouse
q AS (SELECT 1)
SELECT batch_year, batch_month, rejection_reason, count(*) AS rows
FROM judged WHERE invalid
GROUP BY ALL
