-- Reference result of top_online_buyers, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT state, SUM(property_valuation) AS sv, COUNT(property_valuation) AS nv FROM shoppers
      WHERE state IS NOT NULL GROUP BY state),
c AS (SELECT s.customer_id, s.first_name, s.last_name FROM shoppers s JOIN m ON s.state = m.state
      WHERE s.deceased_indicator = 'N' AND s.property_valuation * m.nv > m.sv),
h AS (SELECT o.customer_id, COUNT(*) AS order_count
      FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
      WHERE o.order_status = 'Approved' AND o.online_order = TRUE
        AND p.brand IN ('Alder Cycles', 'Brisk Bikes', 'Corvel Cycles')
      GROUP BY o.customer_id)
SELECT c.customer_id, c.first_name, c.last_name, CAST(h.order_count AS BIGINT) AS order_count
FROM c JOIN h ON c.customer_id = h.customer_id
ORDER BY h.order_count DESC, c.customer_id LIMIT 10
