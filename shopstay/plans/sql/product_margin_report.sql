-- Reference result of product_margin_report, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT p.product_line, p.product_class, SUM(l.quantity) AS units, SUM(CAST(l.quantity * l.item_list_price_at_sale AS DECIMAL(38,3))) AS revenue,
             SUM(CAST(l.quantity * l.item_standard_cost_at_sale AS DECIMAL(38,3))) AS cost
      FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
      WHERE o.order_status = 'Approved' AND l.quantity IS NOT NULL AND l.item_list_price_at_sale IS NOT NULL
        AND l.item_standard_cost_at_sale IS NOT NULL
      GROUP BY 1, 2)
SELECT product_line, product_class, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(38,3)) AS revenue,
       CAST(cost AS DECIMAL(38,3)) AS cost, CAST(revenue - cost AS DECIMAL(38,3)) AS margin,
       CASE WHEN (CAST((revenue) * 1000 AS HUGEINT)) <> 0 THEN sign(CAST((revenue - cost) * 1000 AS HUGEINT)) * sign(CAST((revenue) * 1000 AS HUGEINT)) * ((2 * abs(CAST((revenue - cost) * 1000 AS HUGEINT)) * 10000 + abs(CAST((revenue) * 1000 AS HUGEINT))) // (2 * abs(CAST((revenue) * 1000 AS HUGEINT)))) / 100.0 END AS margin_pct
FROM x
