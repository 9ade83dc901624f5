-- Reference result of room_type_occupancy, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings), s AS (SELECT room_type, CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS a, (weekend_nights + week_nights) AS n, COALESCE(n_adults, 0) + COALESCE(n_children, 0) AS g
      FROM b WHERE status = 'Not_Canceled'), d AS (SELECT CAST(generate_series AS DATE) AS calendar_dt FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY)),
t AS (SELECT DISTINCT room_type FROM b WHERE status = 'Not_Canceled'),
grid AS (SELECT d.calendar_dt, t.room_type FROM d CROSS JOIN t)
SELECT g.calendar_dt, g.room_type, COUNT(s.a) AS occupied_rooms, CAST(COALESCE(SUM(s.g), 0) AS BIGINT) AS guests
FROM grid g LEFT JOIN s ON s.room_type = g.room_type AND s.a IS NOT NULL AND s.n > 0
     AND g.calendar_dt >= s.a AND g.calendar_dt < s.a + s.n
GROUP BY g.calendar_dt, g.room_type
