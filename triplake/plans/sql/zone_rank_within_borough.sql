-- uses: trip_warehouse
c AS (SELECT f.pickup_zone_id, z.borough, count(*) AS trips, sum(f.total_amount) AS revenue,
             sum(CAST(f.total_amount AS DECIMAL(24, 4))) AS exact
      FROM fact f LEFT JOIN zones z ON z.location_id = f.pickup_zone_id GROUP BY ALL)
SELECT * EXCLUDE (exact), CAST(row_number() OVER (PARTITION BY borough ORDER BY exact DESC, pickup_zone_id) AS INTEGER) AS rank FROM c
