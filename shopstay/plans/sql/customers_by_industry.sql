-- Reference result of customers_by_industry, in DuckDB SQL over the tables as views of the same name.
SELECT job_industry_category, COUNT(*) AS cust_count FROM shoppers
GROUP BY job_industry_category ORDER BY cust_count DESC, job_industry_category
