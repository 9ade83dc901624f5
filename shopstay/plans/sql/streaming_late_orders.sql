-- Reference result of streaming_late_orders, in DuckDB SQL over the tables as views of the same name.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(loaded_at AS DATE) AS loaded_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - order_date > 2) AS late_rows,
       CAST(MAX(CAST(loaded_at AS DATE) - order_date) AS INTEGER) AS max_delay_days
FROM o GROUP BY 1
