-- Reference result of top_product_buyers, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT product_id FROM products WHERE product_line = 'Road'
      ORDER BY list_price DESC NULLS FIRST, product_id LIMIT 5),
h AS (SELECT o.customer_id FROM l JOIN t ON l.product_id = t.product_id JOIN o ON l.order_id = o.order_id
      WHERE o.order_status = 'Approved' GROUP BY o.customer_id HAVING COUNT(DISTINCT l.product_id) >= 2)
SELECT s.customer_id, s.first_name, s.last_name FROM shoppers s JOIN h ON s.customer_id = h.customer_id
WHERE s.job_industry_category = 'IT'
