-- uses: trip_warehouse
b AS (SELECT min(pickup_date) - 3 AS lo, max(pickup_date) + 3 AS hi FROM stg),
dates AS (SELECT CAST(strftime(generate_series, '%Y%m%d') AS INTEGER) AS date_key
          FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY))
SELECT 'vendor_id' AS column_name, CAST(vendor_id AS BIGINT) AS from_field, trip_id FROM fact
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendors)
UNION ALL
SELECT 'pickup_date_key', pickup_date_key, trip_id FROM fact
WHERE pickup_date_key IS NOT NULL AND pickup_date_key NOT IN (SELECT date_key FROM dates)
UNION ALL
SELECT 'pickup_zone_id', pickup_zone_id, trip_id FROM fact
WHERE pickup_zone_id IS NOT NULL AND pickup_zone_id NOT IN (SELECT location_id FROM zones)
UNION ALL
SELECT 'dropoff_zone_id', dropoff_zone_id, trip_id FROM fact
WHERE dropoff_zone_id IS NOT NULL AND dropoff_zone_id NOT IN (SELECT location_id FROM zones)
UNION ALL
SELECT 'payment_type_id', payment_type_id, trip_id FROM fact
WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT payment_type_id FROM payments)
