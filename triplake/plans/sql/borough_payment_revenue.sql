-- uses: trip_warehouse
q AS (SELECT 1)
SELECT z.borough AS pickup_borough, p.payment_type_name, count(*) AS trips, sum(f.total_amount) AS revenue
FROM fact f
LEFT JOIN zones z ON z.location_id = f.pickup_zone_id
LEFT JOIN payments p ON p.payment_type_id = f.payment_type_id
GROUP BY ALL
