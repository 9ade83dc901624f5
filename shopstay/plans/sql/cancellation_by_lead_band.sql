-- Reference result of cancellation_by_lead_band, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT CASE WHEN lead_time IS NULL OR lead_time < 0 THEN NULL
                  WHEN lead_time <= 7 THEN '0-7' WHEN lead_time <= 30 THEN '8-30'
                  WHEN lead_time <= 90 THEN '31-90' WHEN lead_time <= 180 THEN '91-180' ELSE '181+' END AS lead_band,
             status FROM b),
y AS (SELECT lead_band, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'Canceled') AS canceled FROM x GROUP BY 1)
SELECT lead_band, bookings, canceled, CASE WHEN (CAST(bookings AS HUGEINT)) <> 0 THEN sign(CAST(canceled AS HUGEINT)) * sign(CAST(bookings AS HUGEINT)) * ((2 * abs(CAST(canceled AS HUGEINT)) * 10000 + abs(CAST(bookings AS HUGEINT))) // (2 * abs(CAST(bookings AS HUGEINT)))) / 100.0 END AS cancel_rate_pct FROM y
