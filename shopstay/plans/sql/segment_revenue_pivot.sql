-- Reference result of segment_revenue_pivot, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings),
x AS (SELECT year, month, market_segment AS seg, SUM(CAST(avg_room_price AS DECIMAL(24,6)) * (weekend_nights + week_nights)) AS s, COUNT(CAST(avg_room_price AS DECIMAL(24,6)) * (weekend_nights + week_nights)) AS c
      FROM b WHERE status = 'Not_Canceled' AND market_segment IN ('Corporate', 'Direct', 'Groups', 'Offline', 'Online')
      GROUP BY 1, 2, 3),
y AS (SELECT year, month, seg, CASE WHEN (CAST((c) * 1000000 AS HUGEINT)) <> 0 THEN sign(CAST((s) * 1000000 AS HUGEINT)) * sign(CAST((c) * 1000000 AS HUGEINT)) * ((2 * abs(CAST((s) * 1000000 AS HUGEINT)) * 100 + abs(CAST((c) * 1000000 AS HUGEINT))) // (2 * abs(CAST((c) * 1000000 AS HUGEINT)))) / 100.0 END AS r FROM x)
SELECT year, month,
       MAX(CASE WHEN seg = 'Corporate' THEN r END) AS "Corporate",
       MAX(CASE WHEN seg = 'Direct' THEN r END) AS "Direct",
       MAX(CASE WHEN seg = 'Groups' THEN r END) AS "Groups",
       MAX(CASE WHEN seg = 'Offline' THEN r END) AS "Offline",
       MAX(CASE WHEN seg = 'Online' THEN r END) AS "Online"
FROM y GROUP BY year, month ORDER BY year NULLS LAST, month NULLS LAST
