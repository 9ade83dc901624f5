-- Reference result of first_purchase_cohort_retention, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM o
      WHERE order_status = 'Approved' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cm FROM a GROUP BY customer_id),
z AS (SELECT cm, COUNT(*) AS n FROM c GROUP BY cm),
x AS (SELECT c.cm, (year(a.m) - year(c.cm)) * 12 + month(a.m) - month(c.cm) AS ms, COUNT(*) AS act
      FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT x.cm AS cohort_month, CAST(x.ms AS INTEGER) AS months_since, z.n AS cohort_size, x.act AS active_customers,
       CASE WHEN (CAST(z.n AS HUGEINT)) <> 0 THEN sign(CAST(x.act AS HUGEINT)) * sign(CAST(z.n AS HUGEINT)) * ((2 * abs(CAST(x.act AS HUGEINT)) * 10000 + abs(CAST(z.n AS HUGEINT))) // (2 * abs(CAST(z.n AS HUGEINT)))) / 100.0 END AS retention_pct
FROM x JOIN z ON x.cm = z.cm
