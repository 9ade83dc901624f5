-- Reference result of exclusive_brands, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
b AS (SELECT p.brand, s.job_industry_category AS ind
      FROM l JOIN o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id
      JOIN products p ON l.product_id = p.product_id)
SELECT brand FROM b WHERE ind = 'Financial Services' AND brand IS NOT NULL AND brand <> ''
EXCEPT
SELECT brand FROM b WHERE ind = 'IT'
