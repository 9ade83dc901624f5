-- Reference result of order_totals, in DuckDB SQL over the tables as views of the same name.
WITH l AS (SELECT DISTINCT * FROM order_lines),
h AS (SELECT order_id, struct_pack(c := customer_id, d := order_date, s := order_status) AS v
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, customer_id DESC NULLS LAST,
                                         order_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
            FROM shop_orders) WHERE rn = 1),
t AS (SELECT order_id, COUNT(*) AS n, SUM(quantity) AS u, SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS r FROM l GROUP BY order_id)
SELECT h.order_id, h.v.c AS customer_id, h.v.d AS order_date, h.v.s AS order_status,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS n_lines, CAST(COALESCE(t.u, 0) AS BIGINT) AS units,
       CAST(COALESCE(t.r, 0) AS DECIMAL(38,3)) AS order_value
FROM h LEFT JOIN t ON h.order_id = t.order_id
