-- Reference result of products_bought_together, in DuckDB SQL over the tables as views of the same name.
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'Approved')
),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_together, ca.n AS orders_a, cb.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = p.a JOIN c cb ON cb.product_id = p.b
