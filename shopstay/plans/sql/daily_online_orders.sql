-- Reference result of daily_online_orders, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT order_date, COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT customer_id) AS unique_customers
FROM o
WHERE order_status = 'Approved' AND online_order = TRUE
  AND order_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-09'
GROUP BY order_date ORDER BY order_date
