-- Reference result of premium_brands_all_units, in DuckDB SQL over the tables as views of the same name.
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT p.brand, SUM(l.quantity) AS units FROM l JOIN products p ON l.product_id = p.product_id GROUP BY p.brand),
c AS (SELECT DISTINCT brand FROM products WHERE standard_cost > 1500)
SELECT u.brand FROM u JOIN c ON u.brand IS NOT DISTINCT FROM c.brand WHERE u.units >= 1000
