-- uses: trip_warehouse
q AS (SELECT 1)
SELECT trip_id, count(DISTINCT batch_year * 100 + batch_month) AS batches, count(*) AS rows,
       CAST(min(batch_year * 100 + batch_month) AS INTEGER) AS first_batch,
       CAST(max(batch_year * 100 + batch_month) AS INTEGER) AS last_batch
FROM stg GROUP BY trip_id HAVING count(DISTINCT batch_year * 100 + batch_month) >= 2
