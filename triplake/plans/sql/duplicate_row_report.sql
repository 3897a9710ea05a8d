-- uses: trip_warehouse
c AS (SELECT *, count(*) AS copies FROM raw GROUP BY ALL)
SELECT batch_year, batch_month, sum(copies) AS input_rows, count(*) AS distinct_rows,
       sum(copies) - count(*) AS duplicate_rows, max(copies) AS max_copies
FROM c GROUP BY batch_year, batch_month
