-- Reference result of customer_order_stats_window, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT o.customer_id, o.order_id, CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3)) AS rev FROM o LEFT JOIN l ON l.order_id = o.order_id),
a AS (SELECT customer_id, SUM(rev) AS tot, MAX(rev) AS mx, MIN(rev) AS mn, COUNT(DISTINCT order_id) AS oc,
             CAST(SUM(rev) AS DOUBLE) / NULLIF(COUNT(rev), 0) AS av
      FROM x GROUP BY customer_id)

SELECT s.customer_id, s.first_name, s.last_name,
       CAST(COALESCE(a.tot, 0) AS DECIMAL(38,3)) AS total_revenue,
       CAST(COALESCE(a.mx, 0) AS DECIMAL(38,3)) AS max_order,
       CAST(COALESCE(a.mn, 0) AS DECIMAL(38,3)) AS min_order,
       CAST(COALESCE(a.oc, 0) AS BIGINT) AS order_count,
       COALESCE(a.av, 0.0) AS avg_order
FROM shoppers s LEFT JOIN a ON s.customer_id = a.customer_id
