-- uses: trip_warehouse
a AS (
    SELECT VendorID AS vendor_id, count(*) AS input_rows,
           count(*) FILTER (WHERE invalid) AS quarantined_rows,
           count(*) FILTER (WHERE NOT invalid AND is_suspicious) AS suspicious_rows,
           count(*) FILTER (WHERE NOT invalid AND payment_type = 0) AS flex_rows
    FROM judged GROUP BY ALL
)
SELECT a.vendor_id, v.vendor_name, input_rows, quarantined_rows, quarantined_rows / input_rows AS quarantine_rate,
       suspicious_rows, flex_rows
FROM a LEFT JOIN vendors v ON a.vendor_id = v.vendor_id
