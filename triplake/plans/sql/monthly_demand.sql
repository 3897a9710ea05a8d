-- uses: trip_warehouse
q AS (SELECT 1)
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips, sum(total_amount) AS revenue
FROM fact GROUP BY ALL
