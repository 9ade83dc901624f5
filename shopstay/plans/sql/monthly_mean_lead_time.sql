-- Reference result of monthly_mean_lead_time, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT year, month, SUM(lead_time) AS s, COUNT(lead_time) AS c FROM b WHERE status = 'Not_Canceled' GROUP BY year, month)
SELECT year, month, CASE WHEN (CAST(c AS HUGEINT)) <> 0 THEN sign(CAST(s AS HUGEINT)) * sign(CAST(c AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(c AS HUGEINT))) // (2 * abs(CAST(c AS HUGEINT)))) / 100.0 END AS mean_lead_time_days FROM x ORDER BY year NULLS LAST, month NULLS LAST
