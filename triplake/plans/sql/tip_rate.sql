-- uses: trip_warehouse
c AS (SELECT payment_type_id, count(*) AS trips, sum(tip_amount) AS total_tips, sum(fare_amount) AS total_fares
      FROM fact GROUP BY ALL)
SELECT *, CASE WHEN total_fares <> 0 THEN total_tips / total_fares END AS tip_rate FROM c
