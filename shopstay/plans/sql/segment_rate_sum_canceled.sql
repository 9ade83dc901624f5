-- Reference result of segment_rate_sum_canceled, in DuckDB SQL over the tables as views of the same name.
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT year, month, market_segment, CAST(round(SUM(CAST(avg_room_price AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_reward
FROM b WHERE status = 'Canceled' GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
