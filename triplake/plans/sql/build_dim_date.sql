-- uses: trip_warehouse
b AS (SELECT min(pickup_date) - 3 AS lo, max(pickup_date) + 3 AS hi FROM stg),
d AS (SELECT CAST(generate_series AS DATE) AS full_date
      FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, rpad(monthname(full_date), 9, ' ') AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day,
       rpad(dayname(full_date), 9, ' ') AS day_name, isodow(full_date) IN (6, 7) AS is_weekend
FROM d
