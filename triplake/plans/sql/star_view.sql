-- uses: trip_warehouse
b AS (SELECT min(pickup_date) - 3 AS lo, max(pickup_date) + 3 AS hi FROM stg),
dates AS (SELECT CAST(strftime(generate_series, '%Y%m%d') AS INTEGER) AS date_key, CAST(generate_series AS DATE) AS full_date
          FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY))
SELECT f.*, v.vendor_name, d.full_date, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, p.payment_type_name
FROM fact f
LEFT JOIN vendors v ON v.vendor_id = f.vendor_id
LEFT JOIN dates d ON d.date_key = f.pickup_date_key
LEFT JOIN zones pz ON pz.location_id = f.pickup_zone_id
LEFT JOIN zones dz ON dz.location_id = f.dropoff_zone_id
LEFT JOIN payments p ON p.payment_type_id = f.payment_type_id
