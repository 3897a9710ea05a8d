-- uses: trip_warehouse
q AS (SELECT 1)
SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips, sum(fare_amount) AS sum_fare_amount, sum(extra) AS sum_extra, sum(mta_tax) AS sum_mta_tax,
       sum(tip_amount) AS sum_tip_amount, sum(tolls_amount) AS sum_tolls_amount,
       sum(improvement_surcharge) AS sum_improvement_surcharge, sum(congestion_surcharge) AS sum_congestion_surcharge,
       sum(airport_fee) AS sum_airport_fee, sum(cbd_congestion_fee) AS sum_cbd_congestion_fee,
       sum(total_amount) AS sum_total_amount
FROM fact GROUP BY ALL
