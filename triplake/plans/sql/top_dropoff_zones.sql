-- uses: trip_warehouse
c AS (SELECT dropoff_zone_id, count(*) AS trips FROM fact GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY trips DESC, dropoff_zone_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.dropoff_zone_id, z.borough, z.zone, trips
FROM r LEFT JOIN zones z ON z.location_id = r.dropoff_zone_id
WHERE rank <= 10
