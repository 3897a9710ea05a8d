-- Shared CTE chain: landed trips of both layouts conformed (raw), judged by
-- the cleaning rules against their own batch window (classified), the valid
-- rows with derived columns (silver), the staging model with its MD5 key
-- (stg) and the trip fact (fact).
WITH raw AS (
    SELECT
        CAST(VendorID AS INTEGER) AS VendorID,
        CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
        CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
        CAST(passenger_count AS DOUBLE) AS passenger_count,
        CAST(trip_distance AS DOUBLE) AS trip_distance,
        CAST(RatecodeID AS DOUBLE) AS RatecodeID,
        store_and_fwd_flag,
        CAST(PULocationID AS INTEGER) AS PULocationID,
        CAST(DOLocationID AS INTEGER) AS DOLocationID,
        CAST(payment_type AS BIGINT) AS payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge,
        Airport_fee AS airport_fee,
        cbd_congestion_fee,
        request_source,
        CAST(batch_year AS INTEGER) AS batch_year,
        CAST(batch_month AS INTEGER) AS batch_month
    FROM yellow_trips
    UNION ALL
    SELECT
        CAST(VendorID AS INTEGER),
        CAST(tpep_pickup_datetime AS TIMESTAMP),
        CAST(tpep_dropoff_datetime AS TIMESTAMP),
        CAST(passenger_count AS DOUBLE),
        CAST(trip_distance AS DOUBLE),
        CAST(RatecodeID AS DOUBLE),
        store_and_fwd_flag,
        CAST(PULocationID AS INTEGER),
        CAST(DOLocationID AS INTEGER),
        CAST(payment_type AS BIGINT),
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge,
        airport_fee,
        CAST(NULL AS DOUBLE),
        CAST(NULL AS VARCHAR),
        CAST(batch_year AS INTEGER),
        CAST(batch_month AS INTEGER)
    FROM yellow_trips_legacy
),
flagged AS (
    SELECT
        *,
        COALESCE(fare_amount < 0, FALSE) AS r1,
        COALESCE(total_amount < 0, FALSE) AS r2,
        COALESCE(tpep_dropoff_datetime < tpep_pickup_datetime, FALSE) AS r3,
        COALESCE(NOT (
            tpep_pickup_datetime >= CAST(make_date(batch_year, batch_month, 1) - INTERVAL 3 DAY AS TIMESTAMP)
            AND tpep_pickup_datetime < CAST(make_date(batch_year, batch_month, 1) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)
        ), FALSE) AS r4,
        COALESCE(passenger_count < 0, FALSE) AS r5
    FROM raw
),
classified AS (
    SELECT
        *,
        NOT (r1 OR r2 OR r3 OR r4 OR r5)
            AND (fare_amount IS NULL OR total_amount IS NULL
                 OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS r0,
        (floor(epoch_us(tpep_dropoff_datetime) / 1000000) - floor(epoch_us(tpep_pickup_datetime) / 1000000)) / 60.0
            AS trip_duration_minutes,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_weekday,
        CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
        COALESCE(trip_distance > 100, FALSE) AS long_distance,
        COALESCE(fare_amount > 500, FALSE) AS high_fare,
        COALESCE(passenger_count = 0, FALSE) AS zero_passengers
    FROM flagged
),
judged AS (
    SELECT
        *,
        (r0 OR r1 OR r2 OR r3 OR r4 OR r5) AS invalid,
        (long_distance OR high_fare OR zero_passengers) AS is_suspicious,
        CASE WHEN r0 THEN 'null required field'
             ELSE concat_ws(', ',
                 CASE WHEN r1 THEN 'negative fare_amount' END,
                 CASE WHEN r2 THEN 'negative total_amount' END,
                 CASE WHEN r3 THEN 'dropoff before pickup' END,
                 CASE WHEN r4 THEN 'pickup_datetime outside plausible month window' END,
                 CASE WHEN r5 THEN 'negative passenger_count' END)
        END AS rejection_reason
    FROM classified
),
silver AS (
    SELECT
        VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
        store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
        request_source, trip_duration_minutes, pickup_date, pickup_hour, pickup_weekday, pickup_month,
        is_suspicious, batch_year, batch_month
    FROM judged
    WHERE NOT invalid
),
stg AS (
    SELECT
        md5(concat_ws('|',
            CAST(VendorID AS VARCHAR),
            CAST(tpep_pickup_datetime AS VARCHAR),
            CAST(tpep_dropoff_datetime AS VARCHAR),
            CAST(PULocationID AS VARCHAR),
            CAST(DOLocationID AS VARCHAR),
            regexp_replace(CAST(fare_amount AS VARCHAR), '\.0$', ''),
            regexp_replace(CAST(trip_distance AS VARCHAR), '\.0$', ''),
            CAST(payment_type AS VARCHAR))) AS trip_id,
        VendorID AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        PULocationID AS pickup_location_id,
        DOLocationID AS dropoff_location_id,
        RatecodeID AS ratecode_id,
        payment_type, passenger_count, trip_distance, trip_duration_minutes,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, cbd_congestion_fee, total_amount,
        pickup_date, pickup_hour, pickup_weekday, pickup_month, is_suspicious, batch_year, batch_month
    FROM silver
),
fact AS (
    SELECT
        trip_id, vendor_id, pickup_datetime, dropoff_datetime,
        CAST(strftime(pickup_date, '%Y%m%d') AS INTEGER) AS pickup_date_key,
        pickup_location_id AS pickup_zone_id,
        dropoff_location_id AS dropoff_zone_id,
        payment_type AS payment_type_id,
        passenger_count, trip_distance, trip_duration_minutes,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, cbd_congestion_fee, total_amount, is_suspicious, batch_year, batch_month
    FROM stg
),
zones AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
    FROM taxi_zones
),
payments AS (
    SELECT * FROM (VALUES
        (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'),
        (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) AS t (payment_type_id, payment_type_name)
),
vendors AS (
    SELECT * FROM (VALUES
        (1, 'Creative Mobile Technologies, LLC'), (2, 'Curb Mobility, LLC'),
        (6, 'Myle Technologies Inc'), (7, 'Helix')) AS t (vendor_id, vendor_name)
)
