-- Reference result of daily_arrival_load, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT year, month, day, COUNT(*) AS total_guests FROM b GROUP BY 1, 2, 3)
SELECT year, month, day, total_guests, CASE WHEN (400) <> 0 THEN sign(CAST(total_guests AS HUGEINT)) * sign(400) * ((2 * abs(CAST(total_guests AS HUGEINT)) * 1000 + abs(400)) // (2 * abs(400))) / 10.0 END AS load_rate_pct
FROM x ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST
