SELECT count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
       count(*) FILTER (WHERE passenger_count <= 0) AS nonpositive_passengers
FROM yellow_trips
