-- Reference result of monthly_brand_revenue, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, p.brand,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS DECIMAL(38,3)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
WHERE o.order_status = 'Approved'
GROUP BY 1, 2, 3
