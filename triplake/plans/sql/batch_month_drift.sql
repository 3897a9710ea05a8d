-- uses: trip_warehouse
m AS (
    SELECT batch_year, batch_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows
    FROM raw WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT *, rows / sum(rows) OVER (PARTITION BY batch_year, batch_month) AS share,
       pickup_year = batch_year AND pickup_month = batch_month AS is_batch_month,
       row_number() OVER (PARTITION BY batch_year, batch_month ORDER BY rows DESC, pickup_year, pickup_month) = 1 AS dominant
FROM m
