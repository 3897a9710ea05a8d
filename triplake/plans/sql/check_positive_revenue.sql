-- uses: trip_warehouse
q AS (SELECT 1)
SELECT trip_id, batch_year, batch_month, total_amount FROM fact WHERE total_amount < 0
