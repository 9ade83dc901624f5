-- Reference result of top_months_not_canceled_share, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
t AS (SELECT COUNT(*) AS n FROM b),
m AS (SELECT month, COUNT(*) AS bookings FROM b WHERE year = 2018 AND status = 'Not_Canceled' GROUP BY month)
SELECT m.month, m.bookings, CASE WHEN (CAST(t.n AS HUGEINT)) <> 0 THEN sign(CAST(m.bookings AS HUGEINT)) * sign(CAST(t.n AS HUGEINT)) * ((2 * abs(CAST(m.bookings AS HUGEINT)) * 10000 + abs(CAST(t.n AS HUGEINT))) // (2 * abs(CAST(t.n AS HUGEINT)))) / 100.0 END AS share_pct FROM m, t
ORDER BY m.bookings DESC, m.month LIMIT 3
