-- Reference result of monthly_mean_nights_all, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT year, month, SUM((weekend_nights + week_nights)) AS s, COUNT((weekend_nights + week_nights)) AS c FROM b  GROUP BY year, month)
SELECT year, month, CASE WHEN (CAST(c AS HUGEINT)) <> 0 THEN sign(CAST(s AS HUGEINT)) * sign(CAST(c AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 10 + abs(CAST(c AS HUGEINT))) // (2 * abs(CAST(c AS HUGEINT)))) / 10.0 END AS mean_booked_nights FROM x ORDER BY year NULLS LAST, month NULLS LAST
