-- uses: trip_warehouse
q AS (SELECT 1)
SELECT * FROM fact
