-- Reference result of streaming_daily_revenue, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_status = 'Approved' AND order_date IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, SUM(CAST(quantity * item_list_price_at_sale AS DECIMAL(38,3))) AS r FROM l GROUP BY order_id)
SELECT o.order_date, COUNT(DISTINCT o.order_id) AS approved_orders, CAST(COALESCE(SUM(v.r), 0) AS DECIMAL(38,3)) AS revenue
FROM o LEFT JOIN v ON o.order_id = v.order_id GROUP BY o.order_date
