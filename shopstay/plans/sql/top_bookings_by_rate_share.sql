-- Reference result of top_bookings_by_rate_share, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT * FROM b WHERE status = 'Not_Canceled' ),
t AS (SELECT SUM(CAST(avg_room_price AS DECIMAL(24,6))) AS tot FROM x),
r AS (SELECT id, SUM(CAST(avg_room_price AS DECIMAL(24,6))) AS rev FROM x GROUP BY id HAVING SUM(CAST(avg_room_price AS DECIMAL(24,6))) IS NOT NULL
      ORDER BY rev DESC, id LIMIT 5)
SELECT r.id, CAST(r.rev AS DOUBLE) AS revenue, CASE WHEN (CAST((t.tot) * 1000000 AS HUGEINT)) <> 0 THEN sign(CAST((r.rev) * 1000000 AS HUGEINT)) * sign(CAST((t.tot) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((r.rev) * 1000000 AS HUGEINT)) * 10000000 + abs(CAST((t.tot) * 1000000 AS HUGEINT))) // (2 * abs(CAST((t.tot) * 1000000 AS HUGEINT)))) / 100000.0 END AS share_pct
FROM r, t ORDER BY r.rev DESC, r.id
