WITH p AS (
    SELECT DISTINCT file_path, batch_year * 100 + batch_month AS b,
           unnest(column_names) AS column_name, unnest(column_types) AS column_type
    FROM file_footers WHERE column_names IS NOT NULL
)
SELECT column_name, column_type, count(DISTINCT file_path) AS files, count(DISTINCT b) AS batches,
       CAST(min(b) AS INTEGER) AS first_batch, CAST(max(b) AS INTEGER) AS last_batch,
       column_name IN ('VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount',
            'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
            'congestion_surcharge', 'Airport_fee', 'cbd_congestion_fee', 'request_source') AS in_contract
FROM p GROUP BY column_name, column_type
