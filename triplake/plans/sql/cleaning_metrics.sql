-- uses: trip_warehouse
q AS (SELECT 1)
SELECT batch_year, batch_month,
       count(*) AS input_rows,
       count(*) FILTER (WHERE NOT invalid) AS valid_rows,
       count(*) FILTER (WHERE invalid) AS quarantined_rows,
       count(*) FILTER (WHERE NOT invalid AND is_suspicious) AS suspicious_rows,
       count(*) FILTER (WHERE NOT invalid AND payment_type = 0) AS flex_valid_rows,
       count(*) FILTER (WHERE NOT invalid AND (year(tpep_pickup_datetime) <> batch_year
                                               OR month(tpep_pickup_datetime) <> batch_month)) AS outside_month_valid_rows
FROM judged
GROUP BY batch_year, batch_month
