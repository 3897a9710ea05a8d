-- uses: trip_warehouse
c AS (SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips, sum(total_amount) AS revenue,
           sum(CAST(total_amount AS DECIMAL(24, 4))) AS exact FROM fact GROUP BY ALL)
SELECT * EXCLUDE (exact), CAST(row_number() OVER (PARTITION BY pickup_zone_id ORDER BY trips DESC, exact DESC, dropoff_zone_id) AS INTEGER)
       AS rank_in_origin
FROM c
