-- Reference result of max_order_gap, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
x AS (SELECT o.customer_id, o.order_date - LAG(o.order_date) OVER (PARTITION BY o.customer_id ORDER BY o.order_date) AS gap
      FROM o WHERE o.order_date IS NOT NULL)
SELECT s.customer_id, s.first_name, s.last_name, s.job_title, CAST(MAX(x.gap) AS INTEGER) AS max_interval_days
FROM x JOIN shoppers s ON x.customer_id = s.customer_id
WHERE x.gap IS NOT NULL
GROUP BY s.customer_id, s.first_name, s.last_name, s.job_title
ORDER BY 5 DESC, 1
