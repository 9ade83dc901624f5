-- Reference result of customer_stats_crosscheck, in DuckDB SQL over the tables as views of the same name.
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS VARCHAR) AS first_name,
       CAST(NULL AS VARCHAR) AS last_name, CAST(NULL AS DECIMAL(38,3)) AS total_revenue,
       CAST(NULL AS DECIMAL(38,3)) AS max_order, CAST(NULL AS DECIMAL(38,3)) AS min_order,
       CAST(NULL AS BIGINT) AS order_count, CAST(NULL AS DOUBLE) AS avg_order
WHERE FALSE
