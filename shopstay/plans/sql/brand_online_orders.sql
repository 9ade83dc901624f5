-- Reference result of brand_online_orders, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT p.brand, COUNT(DISTINCT o.order_id) AS n
      FROM l JOIN o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id
      JOIN products p ON l.product_id = p.product_id
      WHERE o.order_status = 'Approved' AND o.online_order = TRUE AND s.job_industry_category = 'IT'
      GROUP BY p.brand),
b AS (SELECT DISTINCT brand FROM products)
SELECT b.brand, CAST(COALESCE(x.n, 0) AS BIGINT) AS online_orders_count
FROM b LEFT JOIN x ON b.brand IS NOT DISTINCT FROM x.brand
ORDER BY 2 DESC, 1
