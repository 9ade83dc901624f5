-- Reference result of key_violations, in DuckDB SQL over the tables as views of the same name.
SELECT 'shoppers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM shoppers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM products GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, CAST(order_item_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM order_lines GROUP BY order_item_id HAVING order_item_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'bookings' AS table_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM bookings GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
