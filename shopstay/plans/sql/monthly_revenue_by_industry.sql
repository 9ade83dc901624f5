-- Reference result of monthly_revenue_by_industry, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       s.job_industry_category, CAST(SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS DECIMAL(38,3)) AS total_revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN shoppers s ON o.customer_id = s.customer_id
WHERE o.order_status = 'Approved'
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
