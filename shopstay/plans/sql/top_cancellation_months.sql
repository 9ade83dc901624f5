-- Reference result of top_cancellation_months, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
m AS (SELECT month, COUNT(*) FILTER (WHERE status = 'Canceled') AS bookings, COUNT(*) AS total
      FROM b WHERE year = 2018 GROUP BY month)
SELECT month, bookings, CASE WHEN (CAST(total AS HUGEINT)) <> 0 THEN sign(CAST(bookings AS HUGEINT)) * sign(CAST(total AS HUGEINT)) * ((2 * abs(CAST(bookings AS HUGEINT)) * 10000 + abs(CAST(total AS HUGEINT))) // (2 * abs(CAST(total AS HUGEINT)))) / 100.0 END AS share_pct FROM m
ORDER BY CAST(bookings AS DOUBLE) / total DESC, month LIMIT 3
