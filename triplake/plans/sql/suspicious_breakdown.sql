-- uses: trip_warehouse
q AS (SELECT 1)
SELECT batch_year, batch_month, count(*) AS valid_rows,
       count(*) FILTER (WHERE is_suspicious) AS suspicious_rows,
       count(*) FILTER (WHERE long_distance) AS long_distance,
       count(*) FILTER (WHERE high_fare) AS high_fare,
       count(*) FILTER (WHERE zero_passengers) AS zero_passengers
FROM judged WHERE NOT invalid
GROUP BY ALL
