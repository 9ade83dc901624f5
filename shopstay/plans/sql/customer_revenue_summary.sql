-- Reference result of customer_revenue_summary, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
a AS (SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS ao, SUM(l.quantity) AS u, SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS r,
             MIN(o.order_date) AS f, MAX(o.order_date) AS la
      FROM o LEFT JOIN l ON l.order_id = o.order_id WHERE o.order_status = 'Approved' GROUP BY o.customer_id)
SELECT s.customer_id, CAST(COALESCE(a.ao, 0) AS BIGINT) AS approved_orders, CAST(COALESCE(a.u, 0) AS BIGINT) AS units,
       CAST(COALESCE(a.r, 0) AS DECIMAL(38,3)) AS revenue, a.f AS first_order_date, a.la AS last_order_date
FROM shoppers s LEFT JOIN a ON s.customer_id = a.customer_id
