-- uses: trip_warehouse
q AS (SELECT 1)
SELECT payment_type AS value_field, count(*) AS n_records FROM stg
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)
GROUP BY payment_type
