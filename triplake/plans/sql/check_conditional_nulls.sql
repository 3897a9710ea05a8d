-- uses: trip_warehouse
n AS (
    SELECT batch_year, batch_month, payment_type,
           list_filter([CASE WHEN passenger_count IS NULL THEN 'passenger_count' END,
                        CASE WHEN RatecodeID IS NULL THEN 'RatecodeID' END,
                        CASE WHEN store_and_fwd_flag IS NULL THEN 'store_and_fwd_flag' END,
                        CASE WHEN congestion_surcharge IS NULL THEN 'congestion_surcharge' END,
                        CASE WHEN airport_fee IS NULL THEN 'airport_fee' END], lambda x: x IS NOT NULL) AS null_columns
    FROM raw WHERE payment_type <> 0
)
SELECT batch_year, batch_month, payment_type, null_columns, count(*) AS rows
FROM n WHERE len(null_columns) > 0 GROUP BY ALL
