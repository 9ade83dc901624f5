-- Reference result of revenue_extremes, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines), 
r AS (SELECT s.customer_id, s.first_name, s.last_name, s.wealth_segment, COALESCE(SUM(x.rev), 0) AS total_revenue
      FROM shoppers s LEFT JOIN (SELECT o.customer_id, CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3)) AS rev FROM o JOIN l ON l.order_id = o.order_id) x
        ON s.customer_id = x.customer_id
      GROUP BY s.customer_id, s.first_name, s.last_name, s.wealth_segment),
lo AS (SELECT * FROM r ORDER BY total_revenue ASC, customer_id LIMIT 3),
hi AS (SELECT * FROM r ORDER BY total_revenue DESC, customer_id LIMIT 3),
u AS (SELECT * FROM lo UNION SELECT * FROM hi)
SELECT first_name, last_name, CAST(total_revenue AS DECIMAL(38,3)) AS total_revenue FROM u
ORDER BY total_revenue, customer_id
