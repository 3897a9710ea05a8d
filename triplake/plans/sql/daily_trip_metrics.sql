-- uses: trip_warehouse
q AS (SELECT 1)
SELECT CAST(strptime(CAST(pickup_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS full_date, count(*) AS trips,
       sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM fact GROUP BY pickup_date_key
