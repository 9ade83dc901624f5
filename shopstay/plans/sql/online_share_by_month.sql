-- Reference result of online_share_by_month, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
x AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             COUNT(DISTINCT order_id) AS approved_orders,
             COUNT(DISTINCT CASE WHEN online_order = TRUE THEN order_id END) AS online_orders
      FROM o WHERE order_status = 'Approved' GROUP BY 1, 2)
SELECT year, month, approved_orders, online_orders, CASE WHEN (CAST(approved_orders AS HUGEINT)) <> 0 THEN sign(CAST(online_orders AS HUGEINT)) * sign(CAST(approved_orders AS HUGEINT)) * ((2 * abs(CAST(online_orders AS HUGEINT)) * 10000 + abs(CAST(approved_orders AS HUGEINT))) // (2 * abs(CAST(approved_orders AS HUGEINT)))) / 100.0 END AS online_share_pct
FROM x
