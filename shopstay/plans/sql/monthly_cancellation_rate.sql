-- Reference result of monthly_cancellation_rate, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT year, month, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'Canceled') AS canceled FROM b GROUP BY 1, 2)
SELECT year, month, bookings, canceled, CASE WHEN (CAST(bookings AS HUGEINT)) <> 0 THEN sign(CAST(canceled AS HUGEINT)) * sign(CAST(bookings AS HUGEINT)) * ((2 * abs(CAST(canceled AS HUGEINT)) * 10000 + abs(CAST(bookings AS HUGEINT))) // (2 * abs(CAST(bookings AS HUGEINT)))) / 100.0 END AS cancel_rate_pct
FROM x ORDER BY year NULLS LAST, month NULLS LAST
