-- uses: trip_warehouse
b AS (SELECT min(pickup_date) - 3 AS lo, max(pickup_date) + 3 AS hi FROM stg),
days AS (SELECT CAST(generate_series AS DATE) AS full_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY)),
c AS (SELECT pickup_datetime::DATE AS d, count(*) AS trips FROM fact GROUP BY ALL),
j AS (SELECT days.full_date, coalesce(c.trips, 0) AS trips FROM days LEFT JOIN c ON c.d = days.full_date)
SELECT full_date, trips,
       sum(trips) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trips_7d,
       sum(trips) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM j
