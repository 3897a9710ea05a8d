-- uses: trip_warehouse
c AS (SELECT payment_type_id, count(*) AS trips, sum(total_amount) AS revenue FROM fact GROUP BY ALL)
SELECT c.payment_type_id, p.payment_type_name, trips, revenue
FROM c LEFT JOIN payments p ON p.payment_type_id = c.payment_type_id
