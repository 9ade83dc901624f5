-- Reference result of second_purchase_order, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS amt FROM l GROUP BY order_id),
x AS (SELECT o.customer_id, o.order_id, MIN(o.order_date) AS order_date FROM o JOIN v ON o.order_id = v.order_id GROUP BY o.customer_id, o.order_id),
r AS (SELECT x.*, v.amt, ROW_NUMBER() OVER (PARTITION BY x.customer_id ORDER BY x.order_date ASC NULLS LAST, x.order_id) AS rn
      FROM x JOIN v ON x.order_id = v.order_id)
SELECT s.customer_id, s.first_name, s.last_name, r.order_id, r.order_date, CAST(r.amt AS DECIMAL(38,3)) AS order_amount
FROM r JOIN shoppers s ON r.customer_id = s.customer_id WHERE r.rn = 2
