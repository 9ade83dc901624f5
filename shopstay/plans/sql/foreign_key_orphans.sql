-- Reference result of foreign_key_orphans, in DuckDB SQL over the tables as views of the same name.
SELECT 'shop_orders.customer_id' AS relation, CAST(c.customer_id AS BIGINT) AS fk_value, COUNT(*) AS rows FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL
SELECT 'order_lines.order_id' AS relation, CAST(c.order_id AS BIGINT) AS fk_value, COUNT(*) AS rows FROM order_lines c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'order_lines.product_id' AS relation, CAST(c.product_id AS BIGINT) AS fk_value, COUNT(*) AS rows FROM order_lines c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
