-- Reference result of premium_brands, in DuckDB SQL over the tables as views of the same name.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.brand FROM l JOIN products p ON l.product_id = p.product_id
WHERE p.standard_cost > 1500
GROUP BY p.brand HAVING SUM(l.quantity) >= 1000
