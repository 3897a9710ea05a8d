WITH u AS (
    UNPIVOT (SELECT CAST(COLUMNS(lambda c: c NOT IN ('store_and_fwd_flag', 'request_source', 'tpep_pickup_datetime',
                                             'tpep_dropoff_datetime')) AS DOUBLE) FROM yellow_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM u WHERE NOT isnan(v) GROUP BY column_name
