-- Reference result of monthly_room_revenue, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT year, month, SUM((weekend_nights + week_nights)) AS rn, SUM(CAST(avg_room_price AS DECIMAL(24,6)) * (weekend_nights + week_nights)) AS rev,
             SUM(CASE WHEN avg_room_price IS NOT NULL THEN (weekend_nights + week_nights) END) AS pn
      FROM b WHERE status = 'Not_Canceled' AND CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) IS NOT NULL GROUP BY 1, 2)
SELECT year, month, CAST(rn AS BIGINT) AS room_nights, CAST(rev AS DOUBLE) AS stay_revenue,
       CASE WHEN (CAST((pn) * 1000000 AS HUGEINT)) <> 0 THEN sign(CAST((rev) * 1000000 AS HUGEINT)) * sign(CAST((pn) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((rev) * 1000000 AS HUGEINT)) * 100 + abs(CAST((pn) * 1000000 AS HUGEINT))) // (2 * abs(CAST((pn) * 1000000 AS HUGEINT)))) / 100.0 END AS avg_daily_rate
FROM x ORDER BY year, month
