-- Reference result of customer_order_stats_by_order, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT customer_id, order_id FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS val FROM l GROUP BY order_id),
a AS (SELECT o.customer_id, SUM(v.val) AS tot, MAX(v.val) AS mx, MIN(v.val) AS mn,
             COUNT(DISTINCT o.order_id) AS oc, CAST(SUM(v.val) AS DOUBLE) / NULLIF(COUNT(v.val), 0) AS av
      FROM o LEFT JOIN v ON o.order_id = v.order_id GROUP BY o.customer_id)

SELECT s.customer_id, s.first_name, s.last_name,
       CAST(COALESCE(a.tot, 0) AS DECIMAL(38,3)) AS total_revenue,
       CAST(COALESCE(a.mx, 0) AS DECIMAL(38,3)) AS max_order,
       CAST(COALESCE(a.mn, 0) AS DECIMAL(38,3)) AS min_order,
       CAST(COALESCE(a.oc, 0) AS BIGINT) AS order_count,
       COALESCE(a.av, 0.0) AS avg_order
FROM shoppers s LEFT JOIN a ON s.customer_id = a.customer_id
