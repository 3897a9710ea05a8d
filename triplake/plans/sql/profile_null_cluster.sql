SELECT passenger_count IS NULL AS passenger_count_is_null, 'payment_type' AS dimension,
       CAST(payment_type AS BIGINT) AS value, count(*) AS rows
FROM yellow_trips GROUP BY ALL
UNION ALL
SELECT passenger_count IS NULL, 'VendorID', CAST(VendorID AS BIGINT), count(*) FROM yellow_trips GROUP BY ALL
