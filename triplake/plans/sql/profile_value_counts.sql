WITH t AS (SELECT count(*) AS n FROM yellow_trips),
v AS (
    SELECT 'payment_type' AS column_name, CAST(payment_type AS DOUBLE) AS value, count(*) AS rows FROM yellow_trips GROUP BY ALL
    UNION ALL SELECT 'RatecodeID', CAST(RatecodeID AS DOUBLE), count(*) FROM yellow_trips GROUP BY ALL
    UNION ALL SELECT 'VendorID', CAST(VendorID AS DOUBLE), count(*) FROM yellow_trips GROUP BY ALL
)
SELECT column_name, value, rows, rows / t.n AS share FROM v, t
