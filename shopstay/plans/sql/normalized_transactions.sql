-- Reference result of normalized_transactions, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)
SELECT DISTINCT l.order_item_id AS transaction_id, o.customer_id, l.product_id,
       CAST(o.order_date AS TIMESTAMP) AS transaction_date, o.online_order, o.order_status,
       TRY_CAST(l.item_list_price_at_sale AS DECIMAL(10,3)) AS list_price,
       TRY_CAST(l.item_standard_cost_at_sale AS DECIMAL(10,3)) AS standard_cost
FROM l JOIN o ON l.order_id = o.order_id
