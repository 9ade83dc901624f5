-- Reference result of daily_online_orders_filled, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
d AS (SELECT CAST(generate_series AS DATE) AS order_date
      FROM generate_series(TIMESTAMP '2017-04-01', TIMESTAMP '2017-04-09', INTERVAL 1 DAY)),
c AS (SELECT order_date, COUNT(DISTINCT order_id) AS n, COUNT(DISTINCT customer_id) AS u FROM o
      WHERE order_status = 'Approved' AND online_order = TRUE
        AND order_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-09' GROUP BY order_date)
SELECT d.order_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS order_count, CAST(COALESCE(c.u, 0) AS BIGINT) AS unique_customers
FROM d LEFT JOIN c ON d.order_date = c.order_date ORDER BY 1
