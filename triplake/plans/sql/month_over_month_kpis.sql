-- uses: trip_warehouse
m AS (SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
             count(*) AS trips, sum(total_amount) AS revenue FROM fact GROUP BY ALL)
SELECT m.*, p.trips AS prev_trips, p.revenue AS prev_revenue,
       CASE WHEN p.trips <> 0 THEN (m.trips - p.trips) / p.trips END AS trips_change,
       CASE WHEN p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS revenue_change
FROM m LEFT JOIN m p
  ON p.pickup_year * 12 + p.pickup_month = m.pickup_year * 12 + m.pickup_month - 1
