SELECT 'current' AS layout, batch_year, batch_month, count(*) AS rows,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       min(tpep_dropoff_datetime) AS min_dropoff, max(tpep_dropoff_datetime) AS max_dropoff,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoffs
FROM yellow_trips GROUP BY batch_year, batch_month
UNION ALL
SELECT 'legacy', batch_year, batch_month, count(*),
       min(tpep_pickup_datetime), max(tpep_pickup_datetime), min(tpep_dropoff_datetime), max(tpep_dropoff_datetime),
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL), count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)
FROM yellow_trips_legacy GROUP BY batch_year, batch_month
