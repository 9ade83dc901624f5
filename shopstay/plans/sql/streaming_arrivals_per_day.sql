-- Reference result of streaming_arrivals_per_day, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT CAST(try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') AS DATE) AS a, COALESCE(n_adults, 0) + COALESCE(n_children, 0) AS g, status FROM b)
SELECT a AS arrival_date, COUNT(*) AS bookings, CAST(SUM(g) AS BIGINT) AS guests,
       COUNT(*) FILTER (WHERE status = 'Canceled') AS canceled
FROM x WHERE a IS NOT NULL GROUP BY a
