-- uses: trip_warehouse
q AS (SELECT 1)
SELECT batch_year, batch_month, count(*) AS valid_rows,
       count(*) FILTER (WHERE trip_distance = 0 AND fare_amount > 0) AS zero_distance_paid,
       count(*) FILTER (WHERE trip_distance = 0 AND fare_amount > 0) / count(*) AS share,
       avg(fare_amount) FILTER (WHERE trip_distance = 0 AND fare_amount > 0) AS avg_fare
FROM silver GROUP BY ALL
