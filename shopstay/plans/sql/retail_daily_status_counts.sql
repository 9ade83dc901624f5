-- Reference result of retail_daily_status_counts, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
x AS (SELECT order_date, COUNT(*) AS orders,
             COUNT(*) FILTER (WHERE order_status = 'Approved') AS approved,
             COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled
      FROM o GROUP BY order_date)
SELECT order_date, orders, approved, cancelled, orders - approved - cancelled AS other,
       CASE WHEN (CAST(orders AS HUGEINT)) <> 0 THEN sign(CAST(cancelled AS HUGEINT)) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST(cancelled AS HUGEINT)) * 10000 + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) / 100.0 END AS cancel_rate_pct
FROM x
