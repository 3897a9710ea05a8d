-- uses: trip_warehouse
q AS (SELECT 1)
SELECT trip_id AS unique_field, count(*) AS n_records FROM fact WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1
