-- uses: trip_warehouse
-- Trips that break no rule but that of the month window, and whose pickup lies in a landed month.
landed AS (SELECT DISTINCT batch_year AS to_year, batch_month AS to_month FROM raw)
SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
    request_source, trip_duration_minutes, pickup_date, pickup_hour, pickup_weekday, pickup_month,
    long_distance OR high_fare OR zero_passengers AS is_suspicious,
    to_year AS batch_year, to_month AS batch_month,
    batch_year AS from_batch_year, batch_month AS from_batch_month
FROM classified
JOIN landed ON year(tpep_pickup_datetime) = to_year AND month(tpep_pickup_datetime) = to_month
WHERE r4 AND NOT (r1 OR r2 OR r3 OR r5)
    AND fare_amount IS NOT NULL AND total_amount IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
