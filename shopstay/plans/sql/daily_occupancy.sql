-- Reference result of daily_occupancy, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings), s AS (SELECT room_type, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS a, (weekend_nights + week_nights) AS n, COALESCE(n_adults, 0) + COALESCE(n_children, 0) AS g
      FROM b WHERE status = 'Not_Canceled'), d AS (SELECT CAST(generate_series AS DATE) AS calendar_dt FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY)),
x AS (SELECT d.calendar_dt, COALESCE(SUM(s.g), 0) AS total_guests
      FROM d LEFT JOIN s ON s.a IS NOT NULL AND s.n > 0 AND d.calendar_dt >= s.a AND d.calendar_dt < s.a + s.n
      GROUP BY d.calendar_dt)
SELECT calendar_dt, CAST(total_guests AS BIGINT) AS total_guests, CASE WHEN (400) <> 0 THEN sign(CAST(total_guests AS HUGEINT)) * sign(400) * ((2 * abs(CAST(total_guests AS HUGEINT)) * 1000 + abs(400)) // (2 * abs(400))) / 10.0 END AS load_rate_pct
FROM x ORDER BY calendar_dt DESC
