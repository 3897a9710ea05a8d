-- uses: trip_warehouse
q AS (SELECT 1)
SELECT trip_id, batch_year, batch_month, trip_duration_minutes FROM fact WHERE trip_duration_minutes < 0
