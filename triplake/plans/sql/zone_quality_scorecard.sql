-- uses: trip_warehouse
a AS (
    SELECT PULocationID AS pickup_zone_id, count(*) AS input_rows, count(*) FILTER (WHERE invalid) AS quarantined_rows
    FROM judged GROUP BY ALL
)
SELECT pickup_zone_id, input_rows, quarantined_rows, quarantined_rows / input_rows AS quarantine_rate,
       pickup_zone_id IN (SELECT location_id FROM zones) AS known_zone
FROM a
