-- uses: trip_warehouse
d AS (SELECT CAST(range + 1 AS INTEGER) AS weekday,
             dayname(DATE '2023-01-01' + CAST(range AS INTEGER)) AS day_name FROM range(7)),
c AS (SELECT dayofweek(pickup_datetime) + 1 AS weekday, count(*) AS trips FROM fact GROUP BY ALL)
SELECT d.weekday, d.day_name, coalesce(c.trips, 0) AS trips FROM d LEFT JOIN c ON c.weekday = d.weekday
