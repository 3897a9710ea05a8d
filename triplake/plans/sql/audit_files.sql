WITH expected AS (
    SELECT ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount',
            'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
            'congestion_surcharge', 'Airport_fee', 'cbd_congestion_fee', 'request_source'] AS names
),
a AS (
    SELECT f.*,
           CASE WHEN column_names IS NULL THEN []
                ELSE list_sort(list_distinct(list_filter(e.names, lambda x: NOT list_contains(f.column_names, x)))) END
               AS missing_columns,
           CASE WHEN column_names IS NULL THEN []
                ELSE list_sort(list_distinct(list_filter(f.column_names, lambda x: NOT list_contains(e.names, x)))) END
               AS extra_columns
    FROM file_footers f, expected e
),
r AS (
    SELECT *,
           CASE WHEN NOT file_exists THEN 'absent'
                WHEN size_bytes = 0 THEN 'empty'
                WHEN column_names IS NULL OR read_error IS NOT NULL THEN 'unreadable'
                WHEN len(missing_columns) > 0 THEN 'missing columns'
                WHEN num_rows = 0 THEN 'no rows' END AS reason
    FROM a
)
SELECT file_path, CAST(batch_year AS INTEGER) AS batch_year, CAST(batch_month AS INTEGER) AS batch_month,
       CASE WHEN reason IS NULL THEN 'passed' ELSE 'failed' END AS status, reason,
       CASE WHEN reason IS NULL THEN num_rows END AS row_count, missing_columns, extra_columns
FROM r
