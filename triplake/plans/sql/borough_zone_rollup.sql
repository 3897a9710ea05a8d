-- uses: trip_warehouse
j AS (SELECT z.borough, f.pickup_zone_id, f.total_amount FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_zone_id)
SELECT 'zone' AS level, borough, pickup_zone_id, count(*) AS trips, sum(total_amount) AS revenue FROM j GROUP BY borough, pickup_zone_id
UNION ALL
SELECT 'borough', borough, CAST(NULL AS INTEGER), count(*), sum(total_amount) FROM j GROUP BY borough
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), count(*), sum(total_amount) FROM j
