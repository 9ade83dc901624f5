-- Reference result of repeat_purchase_intervals, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
x AS (SELECT order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS g
      FROM o WHERE order_status = 'Approved' AND customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT CAST(g AS INTEGER) AS gap_days, COUNT(*) AS gaps FROM x WHERE g IS NOT NULL GROUP BY 1 ORDER BY 1
