-- uses: trip_warehouse
c AS (SELECT vendor_id, batch_year, batch_month, count(*) AS trips,
             count(*) FILTER (WHERE payment_type_id = 0) AS flex_trips FROM fact GROUP BY ALL)
SELECT c.vendor_id, v.vendor_name, batch_year, batch_month, trips, flex_trips, flex_trips / trips AS flex_share
FROM c LEFT JOIN vendors v ON v.vendor_id = c.vendor_id
