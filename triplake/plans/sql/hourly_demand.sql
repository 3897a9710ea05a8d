-- uses: trip_warehouse
h AS (SELECT CAST(range AS INTEGER) AS pickup_hour FROM range(24)),
c AS (SELECT hour(pickup_datetime) AS pickup_hour, count(*) AS trips FROM fact GROUP BY ALL)
SELECT h.pickup_hour, coalesce(c.trips, 0) AS trips FROM h LEFT JOIN c ON c.pickup_hour = h.pickup_hour
