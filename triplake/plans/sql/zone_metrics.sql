-- uses: trip_warehouse
c AS (SELECT pickup_zone_id, count(*) AS trips, sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare
      FROM fact GROUP BY ALL)
SELECT c.pickup_zone_id, z.borough, z.zone, trips, revenue, avg_fare
FROM c LEFT JOIN zones z ON z.location_id = c.pickup_zone_id
