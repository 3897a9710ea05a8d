-- uses: trip_warehouse
u AS (UNPIVOT (SELECT trip_distance, fare_amount, total_amount, trip_duration_minutes FROM silver)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
q AS (SELECT column_name, count(v) AS "values", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM u GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, f."values", q1, q3, iqr, lower_fence, upper_fence,
       count(*) FILTER (WHERE u.v < lower_fence) AS below, count(*) FILTER (WHERE u.v > upper_fence) AS above
FROM f JOIN u ON u.column_name = f.column_name GROUP BY ALL
