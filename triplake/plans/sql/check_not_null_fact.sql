-- uses: trip_warehouse
u AS (
    SELECT unnest(['trip_id', 'vendor_id', 'pickup_date_key', 'pickup_zone_id', 'dropoff_zone_id', 'payment_type_id'])
               AS column_name,
           unnest([trip_id IS NULL, vendor_id IS NULL, pickup_date_key IS NULL, pickup_zone_id IS NULL,
                   dropoff_zone_id IS NULL, payment_type_id IS NULL]) AS is_null,
           trip_id, batch_year, batch_month
    FROM fact
)
SELECT column_name, trip_id, batch_year, batch_month FROM u WHERE is_null
